"""Exact duplicates against grouping in plain Python, on small texts made up for the test."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from payguard.llm.exact_copies import BLOCK, drop_exact_copies, exact_copy_groups


def made_up_docs():
    long = "".join(chr(97 + i * i % 23) for i in range(5 * BLOCK))
    texts = [None, "", "a", "a ", "A", "ß\U0001f600", long, long[:-1], long + "x", long[:BLOCK] * 3, long[:BLOCK] * 2, "\U0001f600" * (BLOCK + 1),
             long[:BLOCK] + long[:BLOCK], long[BLOCK:] + long[:BLOCK], long[:BLOCK]]
    rows = [(i, t) for i, t in enumerate(texts)]
    return rows + [(100 + i, t) for i, t in rows if i % 2] + [(200 + i, long) for i in range(9)] + rows[6:8] + [(None, "a")]


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    out = []
    for i, t in rows:
        ids = [x for x in groups[t or ""] if x is not None]
        best = max(ids) if ids else None
        out.append((i, best, len(groups[t or ""]), i == best, hashlib.sha256((t or "").encode()).hexdigest()))
    return sorted(out, key=str)


def test_groups_equal_plain_grouping(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, name string")
    assert sorted((tuple(r) for r in exact_copy_groups(docs).collect()), key=str) == expected(rows)


def test_blocks_that_share_a_code_stay_apart(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = exact_copy_groups(docs, code=F.length("block").cast("long") % 2)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows)


def test_the_largest_key_stays(spark):
    docs = spark.createDataFrame([(1, "a", 0), (7, "a", 1), (7, "a", 1), (2, "b", 2), (None, "a", 3), (3, None, 4), (4, "", 5)],
                                 "doc_id long, text string, level int")
    assert sorted(tuple(r) for r in drop_exact_copies(docs).collect()) == [(2, "b", 2), (4, "", 5), (7, "a", 1)]
    assert exact_copy_groups(docs.limit(0)).count() == 0


def test_different_texts_without_a_key_of_their_own_all_stay(spark):
    rows = [(None, "a"), (None, "b"), (None, "b"), (None, "c"), (5, "c"), (5, "d"), (5, "e"), (6, "e")]
    kept = drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted([(None, "a"), (None, "b"), (5, "c"), (5, "d"), (6, "e")], key=str)
