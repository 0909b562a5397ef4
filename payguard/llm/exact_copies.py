"""Exact duplicates by naming blocks of text, then pairs of names, until each text has one name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .columns import unused
from .totals import slices

#: Characters in a block. Most texts are one block, which needs no pairing.
BLOCK = 4096


def _numbered(distinct: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows with an integer ``name`` each: their place in sorted order within one of
    many slices, interleaved so that no two slices share a name."""
    parts = slices(distinct)
    part = F.pmod(F.xxhash64(*columns), F.lit(parts))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*columns)) - 1
    return (distinct.withColumn("_part", part)
            .withColumn("name", place.cast("long") * parts + F.col("_part")).drop("_part"))


def _blocks(rows: DataFrame, code: Column) -> DataFrame:
    """(key, digest, n, place, block, code) for each fixed-size block; a text without characters has one empty block."""
    cut = F.expr(f"regexp_extract_all(body, '(?s).{{1,{BLOCK}}}', 0)")
    cut = F.when(F.length("body") <= BLOCK, F.array("body")).otherwise(cut)
    return (rows.select("key", "digest", cut.alias("blocks"))
            .select("key", "digest", F.size("blocks").alias("n"), F.posexplode("blocks").alias("place", "block"))
            .withColumn("code", code))


def _first_names(rows: DataFrame, code: Column) -> DataFrame:
    """(key, digest, n, place, name): equal names for equal blocks only.

    Blocks meet by a 64-bit code. Where each code stands for a single block, which is checked
    on the blocks themselves, the code finds a block's name; else code and block do.
    """
    blocks = _blocks(rows, code)
    dictionary = materialize(
        blocks.groupBy("code").agg(F.collect_set("block").alias("same"))
        .select("code", F.when(F.size("same") > 1, F.col("same")).alias("same")), "block-codes")
    if dictionary.where("same is not null").isEmpty():
        named, by = _numbered(dictionary.select("code"), ["code"]), ["code"]
    else:
        every = blocks.groupBy("code", "block").agg(F.lit(1)).select("code", "block")
        named, by = _numbered(every, ["code", "block"]), ["code", "block"]
    return blocks.select("key", "digest", "n", "place", *by).join(named, by).select("key", "digest", "n", "place", "name")


def _paired(names: DataFrame) -> DataFrame:
    """Halve the names of each text: adjacent pairs get one name, equal for equal pairs only."""
    left, right = F.max(F.when(F.col("place") % 2 == 0, F.col("name"))), F.max(F.when(F.col("place") % 2 == 1, F.col("name")))
    pairs = (names.groupBy("key", "digest", "n", F.expr("place div 2").cast("int").alias("place"))
             .agg(left.alias("a"), F.coalesce(right, F.lit(-1)).alias("b")))
    pairs = materialize(pairs, "block-pairs")
    named = _numbered(pairs.groupBy("a", "b").agg(F.lit(1)).select("a", "b"), ["a", "b"])
    return pairs.join(named, ["a", "b"]).select("key", "digest", F.ceil(F.col("n") / 2).cast("int").alias("n"), "place", "name")


def identities(rows: DataFrame, code: Column | None = None) -> DataFrame:
    """(key, digest, level, name): two texts share level and name exactly if they are equal.

    ``rows`` has ``key``, ``body`` (not null) and ``digest``, which tells rows that repeat a
    key apart. ``level`` is the number of pairings a text went through. Pairing takes as many
    passes as the logarithm of the longest text's blocks; each pass is a written table.
    """
    names = materialize(_first_names(rows, F.xxhash64("block") if code is None else code), "block-names")
    level, done = 0, []
    while True:
        done.append(names.where("n = 1").select("key", "digest", F.lit(level).alias("level"), "name"))
        rest = names.where("n > 1")
        if rest.isEmpty():
            break
        names, level = materialize(_paired(rest), "block-names"), level + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.groupBy("key", "digest").agg(F.min("level").alias("level"), F.min("name").alias("name"))


def text_digest(text: str) -> Column:
    """The SHA-256 of a text column's UTF-8 bytes; null counts as the empty text."""
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256)


def exact_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", code: Column | None = None) -> DataFrame:
    """One row (doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Equal texts form a group; null counts as the empty text. keep_id is the group's largest
    key, kept tells whether the row has it, group_size counts rows. Rows that repeat a key
    and a text each count and get the same answer. Null keys rank lowest. Other columns are
    not read; an empty table gives an empty result. ``code`` replaces the 64-bit code that
    brings equal blocks together.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), body.alias("body"))
    hashed = rows.withColumn("digest", F.xxhash64("body"))
    found = materialize(identities(hashed, code), "identities")
    same = lambda a, b: (a.key.eqNullSafe(b.key)) & (a.digest == b.digest)
    marks = hashed.select("key", "digest", text_digest("body").alias("text_sha256"))
    named = marks.join(found, same(marks, found)).select(marks.key, "text_sha256", "level", "name")
    named = materialize(named, "identities")
    groups = named.groupBy("level", "name").agg(F.max("key").alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        F.col("key").alias("doc_id"), "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: one that has the group's largest key.

    A row is known by its key and its text, so different texts that share a key, or have none,
    all stay. A null key stays only where its group has no other. All columns stay as they are.
    """
    digest, kept, kept_digest = (unused(docs, name) for name in ("text_digest", "kept_key", "kept_digest"))
    keep = exact_copy_groups(docs, key, text).where("kept").select(F.col("doc_id").alias(kept), F.col("text_sha256").alias(kept_digest))
    marked = docs.withColumn(digest, text_digest(text))
    same = F.col(key).eqNullSafe(F.col(kept)) & (F.col(digest) == F.col(kept_digest))
    return marked.join(keep, same, "left_semi").dropDuplicates([key, digest]).drop(digest)
