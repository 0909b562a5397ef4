"""MinHash near-duplicates against a pairwise comparison of all shingle sets, on texts made up for the test."""

import random

import numpy as np

from payguard.llm.shared_shingles import APART, SKETCH, overlap_groups, marks, share_enough, shingle_set


def plain_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    return {" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_components(rows):
    sets, root = {i: plain_set(t) for i, t in rows}, {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_docs(seed=1, groups=40, most=25):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one"), (6, "a b c d e"), (7, "É b\tc"), (8, "é b c")]
    shared = [rng.choice(words) for _ in range(60)]
    for g in range(groups):
        base = [rng.choice(words) for _ in range(rng.randrange(5, 300))] + shared * (g % 2)
        for j in range(rng.randrange(1, most)):
            changed = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40)):
                changed[rng.randrange(len(base))] = rng.choice(words)
            rows.append((1000 * (g + 1) + j, rng.choice([" ", "\n"]).join(changed)))
    rng.shuffle(rows)
    return rows


def test_groups_equal_pairwise_comparison(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows + rows[:3]], "doc_id long, text string, node string, component_id string")
    got = overlap_groups(docs).collect()
    want = plain_components(rows)
    assert len(got) == len(rows) + 3
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_cluster_is_found_whole(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(900)}" for _ in range(300)]
    rows = []
    for i in range(900):
        changed = list(base)
        for _ in range(rng.randrange(6)):
            changed[rng.randrange(300)] = f"v{rng.randrange(9000)}"
        rows.append((i, " ".join(changed)))
    got = overlap_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_components(rows)


def test_empty_table_and_null_keys(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert overlap_groups(empty).collect() == []
    rows = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "e f g"), (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in overlap_groups(rows).collect()), key=str)
    assert got == sorted([(None, 7, False), (7, 7, True), (None, None, True), (None, None, True)], key=str)


def test_sketches_of_sets_at_the_limit_stay_close():
    rng = np.random.default_rng(2)
    for _ in range(300):
        codes = np.unique(rng.integers(0, 1 << 62, 400).astype(np.uint64))
        n = len(codes)
        a, b = np.sort(codes[:int(n * 0.925)]), np.sort(codes[int(n * 0.075):])
        assert share_enough(a, b, 84)
        bits = [np.frombuffer(marks(x)[:SKETCH // 8], np.uint64) for x in (a, b)]
        assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= APART


def test_shingles_are_distinct_and_lower_case():
    assert len(shingle_set("a b C a B c")) == len(plain_set("a b C a B c")) == 3
    assert len(shingle_set("")) == 0 and len(shingle_set("a b")) == 1
