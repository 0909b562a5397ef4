"""Top-k search and sharding against brute force, on small rows made up for the test."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

import payguard.llm.search as search
from payguard.llm.search import top_matches
from payguard.llm.shards import balanced_shards


def test_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 7)
    rng = random.Random(1)
    rows = [(i, [rng.choice([-1, 1]) * rng.random() for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[5][1]) for i in range(300, 330)]
    rows += [(400, None), (401, [1.0, None]), (500, [float("nan"), 1.0]), (402, [math.inf]), (600, []), (403, [0.5, 0.25]), (None, [1.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    got = sorted(tuple(r) for r in top_matches(df, df.where("vec_id % 20 = 0"), 10).collect())
    import numpy as np
    ints = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in ints if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:10]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert got == sorted(want)
    assert top_matches(df.limit(0), df.limit(0)).count() == 0
    assert top_matches(df.where("vec_id < 4"), df.where("vec_id < 2")).count() == 6


@pytest.mark.parametrize("hot", [0, 400])
def test_shards_are_even_and_keep_equal_texts_together(spark, hot):
    rng = random.Random(hot)
    texts = [None, "", "é"] + [f"text {i}" for i in range(500)]
    texts += [f"copy {i}" for i in range(60) for _ in range(rng.randrange(2, 8))] + ["hot"] * hot
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "n"), (3, "text 0")]
    out = balanced_shards(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, shard int")).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in out) == Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    sizes, slots = Counter(r.shard for r in out), defaultdict(list)
    assert max(sizes.values()) - min(sizes[s] for s in range(24)) <= 1
    for r in out:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = defaultdict(set)
    for r in out:
        groups[r.text_crc32].add(r.shard)
    cut = {c: len(s) for c, s in groups.items() if len(s) > 1}
    largest = -(-len(rows) // 24)
    assert cut.pop(zlib.crc32(b"hot"), 0) <= (-(-hot // largest) + 2 if hot else 0)
    assert len(cut) <= 3


@pytest.mark.parametrize("copies", [2, 5])
def test_no_group_is_cut_while_most_rows_have_copies(spark, copies):
    texts = [f"copy {i}" for i in range(1920 // copies) for _ in range(copies)] + [f"text {i}" for i in range(480)]
    out = balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), rounds=1).collect()
    assert set(Counter(r.shard for r in out).values()) == {100}
    assert len({(r.shard, r.slot) for r in out}) == len(texts)
    assert len({(r.text_crc32, r.shard) for r in out}) == len(set(texts))


def test_few_or_no_rows_are_dealt(spark):
    docs = spark.createDataFrame([(i, "same") for i in range(5)], "doc_id long, text string")
    assert sorted(r.slot for r in balanced_shards(docs).collect()) == [0] * 5
    assert balanced_shards(docs.limit(0)).count() == 0
