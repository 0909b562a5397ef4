"""What filters of a corpus do to each other: removals, redundancies and losses in every order of the filters."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of one text by itself: A too few words, B too repetitive, C too many
    capitals, D holds marks of code or markup."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")
    capitals = F.length(text) - F.length(F.translate(text, _CAPITALS, ""))
    return {"A": F.size(words) < 100, "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals > 10 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def _rows(docs: DataFrame, labels: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """One row for each document with its number, part, the filters it fails, and the text's digest."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), body.alias("text"))
    fails = [F.when(condition, F.lit(name)) for name, condition in text_filters(F.col("text")).items()]
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "key", "part", F.sha2("text", 256).alias("digest"),
                       F.array_compact(F.array(*fails)).alias("fails"))
    known = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    return materialize(rows.join(known, "key", "left").withColumns({c: F.coalesce(c, F.lit(False)).cast("int") for c in ("good", "toxic")}), "audited")


def _failing(rows: DataFrame) -> dict[str, DataFrame]:
    """One table of row numbers for each filter. A row fails E if a smaller key has its text."""
    first = rows.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").select("digest", "first")
    later = rows.join(first, "digest").where(F.col("key") > F.col("first"))
    out = {name: rows.where(F.array_contains("fails", name)) for name in "ABCD"} | {"E": later}
    return {name: materialize(ids.select("row"), f"failing-{name.lower()}") for name, ids in out.items()}


def prefix_survivors(rows: DataFrame, failing: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` once for each set of filters that they survive, with the set's bits in ``applied``.

    Who survives the first filters of an order depends on which they are, not on their order, so
    each set of filters needs one left-anti join, made for half of the sets at once.
    """
    out = rows.withColumn("applied", F.lit(0))
    for i, ids in enumerate(failing.values()):
        passed = out.join(ids, "row", "left_anti").withColumn("applied", F.col("applied") + (1 << i))
        out = materialize(out.select(passed.columns).union(passed), "survivors")
    return out


def _steps(names: str) -> list[tuple]:
    """(filter_order, step, filter, applied before, weight) of each step of each order. The weight
    is the number of orders that apply the same filters before this one."""
    steps = []
    for order in permutations(range(len(names))):
        for step, i in enumerate(order):
            before = sum(1 << j for j in order[:step])
            steps.append(("".join(names[j] for j in order), step + 1, names[i], before, factorial(step) * factorial(len(names) - 1 - step)))
    return steps


def filter_interactions(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """What each of five filters does at each step of all 120 orders, by part of the corpus.

    Documents fail A under 100 words, B if under 80 % of their words are distinct, C if over 10 %
    of their characters are capitals, D if they hold one of #$%&*|, E if a smaller key has the
    same text. The result has one row per part, filter_order and step, zeros included: documents
    kept after the step, removed by it, redundant (fail its filter, but removed before),
    unique_fails (fail no other filter), good_lost and toxic_lost (removed here, with that
    label), and shapley (removed by this filter, summed over all orders).

    A null text counts as empty and a null part as the empty string. Every row counts, also one
    that repeats a key; a null key is neither smaller nor larger than another and has no labels;
    a repeated label counts once; other columns are not read; an empty table gives an empty result.

    Each filter has a table of the rows that fail it. Left-anti joins with these tables give the
    survivors of each set of filters, and left-semi joins tell which of them the next filter removes.
    Rows that fail no filter survive everything and are only counted.
    """
    spark = docs.sparkSession
    rows = _rows(docs, labels, key, text, part)
    failing = _failing(rows)
    names = "".join(failing)
    some = failing["A"]
    for name in names[1:]:
        some = some.union(failing[name])
    at_risk = materialize(rows.select("row", "part", "good", "toxic").join(some, "row", "left_semi"), "at-risk")
    survivors = prefix_survivors(at_risk, failing)

    removed = None
    for i, name in enumerate(names):
        here = (survivors.where(F.col("applied").bitwiseAND(1 << i) == 0).join(failing[name], "row", "left_semi")
                .groupBy("part", F.lit(name).alias("filter"), "applied")
                .agg(F.count("*").alias("removed"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost")))
        removed = here if removed is None else removed.union(here)
    totals = rows.groupBy("part").agg(F.count("*").alias("total"))
    steps = _steps(names)
    once = [F.struct(F.lit(name).alias("filter"), F.lit(before).alias("applied"), F.lit(orders).alias("orders"))
            for name, before, orders in sorted({s[2:] for s in steps})]
    grid = totals.withColumn("at", F.explode(F.array(*once))).select("part", "at.*")  # zeros included
    counts = grid.join(removed, ["part", "filter", "applied"], "left").fillna(0, ["removed", "good_lost", "toxic_lost"])
    counts = materialize(counts, "removals")
    per_filter = counts.groupBy("part", "filter").agg(
        F.max(F.when(F.col("applied") == 0, F.col("removed"))).alias("fails"),
        F.sum(F.col("removed") * F.col("orders")).alias("shapley"),
        F.max(F.when(F.bit_count("applied") == len(names) - 1, F.col("removed"))).alias("unique_fails"))
    left = survivors.groupBy("part", "applied").agg(F.count("*").alias("left"))
    clean = totals.join(at_risk.groupBy("part").agg(F.count("*").alias("risky")), "part", "left").select(
        "part", (F.col("total") - F.coalesce("risky", F.lit(0))).alias("clean"))
    bit = F.create_map(*[x for i, name in enumerate(names) for x in (F.lit(name), F.lit(1 << i))])
    out = (counts.drop("orders").join(per_filter, ["part", "filter"]).join(clean, "part")
           .withColumn("after", F.col("applied") + bit[F.col("filter")])
           .join(left.withColumnRenamed("applied", "after"), ["part", "after"], "left")
           .join(F.broadcast(spark.createDataFrame([s[:4] for s in steps], "filter_order string, step int, filter string, applied int")), ["filter", "applied"]))
    return out.select("part", "filter_order", "step", (F.coalesce("left", F.lit(0)) + F.col("clean")).alias("kept"), "removed",
                      (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley")
