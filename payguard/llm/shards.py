"""Deals documents into shards of equal row counts that keep equal texts together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .totals import running_total

SHARDS = 24
#: Most rounds of label propagation; it ends earlier once nothing moves. Groups still cut then are joined at once.
ROUNDS = 16


def _per_shard(values: list[int], shard: Column) -> Column:
    """The value that belongs to a shard."""
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), (shard + 1).cast("int"))


def _round(placed: DataFrame, room: list[int]) -> DataFrame:
    """Move linked documents towards the shard with most of their group, as far as it has room.

    ``placed`` counts each group's documents (n) in each shard. Documents leave full shards too,
    but only for a shard that has as many of their group or more; a hash decides between equals.
    Where more want to enter a shard than it has room for, small groups go first.
    """
    open_ = _per_shard(room, F.col("shard")) > 0
    group = Window.partitionBy("group")
    placed = placed.withColumn("pull", F.struct("n", F.xxhash64("group", "shard").alias("tie"), "shard"))
    placed = placed.withColumn("most", F.max(F.when(open_, F.col("pull"))).over(group)).withColumn("target", F.col("most.shard"))
    placed = placed.withColumn("leaves", F.when(F.col("pull") < F.col("most"), F.col("n")).otherwise(0))
    wishes = placed.groupBy("group", "target").agg(F.sum("leaves").alias("wish")).where("wish > 0")
    wishes = materialize(wishes.withColumn("size", F.floor(F.log2("wish"))), "shard-moves")
    smaller = wishes.groupBy("target", "size").agg(F.sum("wish").alias("all"))
    smaller = smaller.withColumn("smaller", F.coalesce(F.sum("all").over(
        Window.partitionBy("target").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("all")
    queue = running_total(wishes, ["target", "size"], ["group"], F.col("wish"), "ahead").join(smaller, ["target", "size"])
    free = _per_shard(room, F.col("target")) - F.col("ahead") - F.col("smaller")
    moves = queue.select("group", F.greatest(F.least("wish", free), F.lit(0)).alias("moves")).where("moves > 0")
    joined = placed.join(moves, "group", "left").withColumn("moves", F.coalesce("moves", F.lit(0)))
    ahead = F.coalesce(F.sum("leaves").over(group.orderBy("n", "shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    gone = F.greatest(F.least("leaves", F.col("moves") - ahead), F.lit(0))
    gains = F.when(F.col("shard") == F.col("target"), F.col("moves")).otherwise(0)
    return joined.select("group", "shard", (F.col("n") - gone + gains).cast("long").alias("n")).where("n > 0")


def _loads(placed: DataFrame, shards: int) -> list[int]:
    loads = dict(placed.groupBy("shard").agg(F.sum("n")).collect())
    return [loads.get(s, 0) for s in range(shards)]


def balanced_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row.

    The law is ``rows``: shards differ by one row at most. Rows with equal texts (null counts
    as empty) are linked. They start in shards given by their keys; then, round by round, they
    move to the shard that most of their group is in, within each shard's quota of rows, until
    nothing moves. Groups that are still cut are then put where a shard has room for all of
    them. So a group is cut only if no shard has room for it when its turn comes. Rows without
    links fill what is left. slot numbers a shard's rows from 0; size is the text's UTF-8 bytes
    plus 8; grown_shard is null under this law.

    Groups are held as counts per shard, never as lists of rows, and rows find their place by
    their rank in the group, so a group with a third of all rows spreads over all tasks.
    Repeated rows and null keys are dealt like others; other columns are not read; an empty
    table gives an empty result.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).alias("doc_id"), (F.octet_length(F.coalesce(F.col(text).cast("string"), F.lit(""))) + 8).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"), F.unhex(F.sha2(body, 256)).alias("group"))
    rows = materialize(rows, "shard-rows")
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    placed = rows.groupBy("group", start.alias("shard")).agg(F.count("*").alias("n"))
    placed = placed.withColumn("all", F.sum("n").over(Window.partitionBy("group"))).where("all > 1").drop("all")
    placed = materialize(_within(placed, quota, shards), "shard-links")
    loads = _loads(placed, shards)
    for _ in range(rounds):
        moved = materialize(_round(placed, [q - n for q, n in zip(quota, loads)]), "shard-links")
        same = placed.join(moved, ["group", "shard", "n"], "left_anti").isEmpty()
        placed, loads = moved, _loads(moved, shards)
        if same:
            break
    placed = _joined(placed, quota, shards)
    loads = _loads(placed, shards)
    return _dealt(rows, placed, loads, quota)


def _within(placed: DataFrame, quota: list[int], shards: int) -> DataFrame:
    """Spread the linked rows of any shard that starts above its quota over all shards anew."""
    placed = materialize(placed, "shard-links")
    if all(n <= q for n, q in zip(_loads(placed, shards), quota)):
        return placed
    groups = materialize(placed.groupBy("group").agg(F.sum("n").alias("n")).withColumn("all", F.lit(0)), "shard-links")
    return _laid(groups, quota, shards)


def _laid(groups: DataFrame, room: list[int], shards: int) -> DataFrame:
    """Groups (group, n, all) one after another in the shards' room; only one can lie across the end of each."""
    ends = [0]
    for free in room:
        ends.append(ends[-1] + free)
    before = running_total(groups, ["all"], ["group"], F.col("n"))
    pieces = F.array(*[F.struct(F.lit(s).alias("shard"), (F.least(F.col("before") + F.col("n"), F.lit(ends[s + 1])) - F.greatest("before", F.lit(ends[s]))).cast("long").alias("n"))
                       for s in range(shards)])
    return before.select("group", F.explode(pieces).alias("p")).select("group", "p.shard", "p.n").where("n > 0")


def _joined(placed: DataFrame, quota: list[int], shards: int) -> DataFrame:
    """Put each group that lies in several shards into one that has room for all of it.

    Such groups are laid anew into the room that the others leave. The few that then lie
    across the end of a shard, fewer than there are shards, are placed one by one, small ones first.
    """
    parts = F.count("*").over(Window.partitionBy("group"))
    placed = materialize(placed.withColumn("parts", parts), "shard-links")
    whole, cut = placed.where("parts = 1").drop("parts"), placed.where("parts > 1")
    if cut.isEmpty():
        return whole
    groups = materialize(cut.groupBy("group").agg(F.sum("n").alias("n")).withColumn("all", F.lit(0)), "shard-links")
    room = [q - n for q, n in zip(quota, _loads(whole, shards))]
    laid = materialize(_laid(groups, room, shards).withColumn("parts", parts), "shard-links")
    whole = whole.unionByName(laid.where("parts = 1").drop("parts"))
    room = [q - n for q, n in zip(quota, _loads(whole, shards))]
    across = laid.where("parts > 1").groupBy("group").agg(F.sum("n").alias("n")).collect()
    pieces = _fitted([(bytes(group), n) for group, n in across], room)
    return materialize(whole.unionByName(placed.sparkSession.createDataFrame(pieces, "group binary, shard int, n long")), "shard-links")


def _fitted(groups: list[tuple[bytes, int]], room: list[int]) -> list[tuple[bytes, int, int]]:
    """(group, shard, n): each group in the fullest shard that can hold it, else in as few shards as possible."""
    room, pieces = list(room), []
    for group, n in sorted(groups, key=lambda g: (g[1], g[0])):
        fits = [s for s, free in enumerate(room) if free >= n]
        for s in [min(fits, key=room.__getitem__)] if fits else sorted(range(len(room)), key=lambda s: -room[s]):
            take = min(n, room[s])
            if take:
                pieces.append((group, s, take))
                room[s], n = room[s] - take, n - take
    return pieces


def _dealt(rows: DataFrame, placed: DataFrame, loads: list[int], quota: list[int]) -> DataFrame:
    """Each row's shard and slot, from its rank in its group or among the rows without links."""
    slots = running_total(placed, ["shard"], ["group"], F.col("n"), "slot")
    runs = slots.groupBy("group").agg(F.array_sort(F.collect_list(F.struct("shard", "n", "slot"))).alias("runs"))  # one for each shard at most
    ends = F.expr("transform(runs, (r, i) -> named_struct('shard', r.shard, 'slot', r.slot, 'first', aggregate(slice(runs, 1, i), 0L, (a, x) -> a + x.n), 'n', r.n))")
    marked = materialize(rows.join(runs.select("group", ends.alias("runs")), "group", "left"), "shard-rows")
    linked = running_total(marked.where("runs is not null"), ["group"], ["doc_id"], name="rank")
    linked = linked.withColumn("run", F.expr("filter(runs, r -> rank >= r.first and rank < r.first + r.n)[0]"))
    linked = linked.select("doc_id", "size", "text_crc32", F.col("run.shard").alias("shard"), (F.col("run.slot") + F.col("rank") - F.col("run.first")).alias("slot"))
    first, firsts = 0, []
    for q, n in zip(quota, loads):
        firsts.append(first)
        first += q - n
    single = running_total(marked.where("runs is null").withColumn("all", F.lit(0)), ["all"], ["doc_id", "group"], name="rank")
    firsts_col = F.array(*[F.lit(f).cast("long") for f in firsts])
    single = single.withColumn("shard", F.size(F.filter(firsts_col, lambda f: f <= F.col("rank"))) - 1)
    single = single.select("doc_id", "size", "text_crc32", "shard", (F.col("rank") - _per_shard(firsts, F.col("shard")) + _per_shard(loads, F.col("shard"))).alias("slot"))
    return linked.unionByName(single).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
                                             F.lit(None).cast("int").alias("grown_shard"))
