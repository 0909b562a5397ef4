"""Near-duplicates against a pairwise brute force, on small texts made up for the test."""

import random

import numpy as np
import xxhash

from payguard.llm.near_copies import Ring, code_links, drop_near_copies, fingerprint, near_copy_groups


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    codes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def components(nodes, near):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def made_up_docs():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "a b c d e"), (7, "É b\tc")]
    for i in range(12):
        base = [rng.choice(words) for _ in range(rng.randrange(30, 300))]
        rows.append((100 * i + 10, " ".join(base)))
        for j in range(rng.randrange(9)):
            changed = list(base)
            for _ in range(rng.randrange(1, 4)):
                changed[rng.randrange(len(base))] = rng.choice(words)
            rows.append((100 * i + 11 + j, "\n".join(changed)))
    return rows + rows[-2:]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for _, text in made_up_docs():
        assert fingerprint(text) == plain_fingerprint(text)


def test_groups_equal_pairwise_search(spark):
    rows = made_up_docs()
    got = near_copy_groups(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")).collect()
    codes = {i: fingerprint(t) for i, t in rows}
    want = components(sorted(codes), lambda a, b: bin(codes[a] ^ codes[b]).count("1") <= 4)
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{codes[i]:016x}", want[i]) for i in codes}


def test_links_connect_dense_clusters(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 6, dtype=np.uint64)
    codes = {0, 2**64 - 1}
    for c in centres:
        for _ in range(60):
            flips = rng.choice(64, rng.integers(0, 7), replace=False)
            codes.add(int(c) ^ sum(1 << int(b) for b in flips))
    signed = [c - 2**64 if c >= 2**63 else c for c in codes]
    links = code_links(spark.createDataFrame([(c,) for c in signed], "code long")).collect()
    assert all(bin((r.a ^ r.b) & (2**64 - 1)).count("1") <= 4 for r in links)
    pairs = {frozenset((r.a, r.b)) for r in links}
    near = lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= 4
    assert components(signed, lambda a, b: frozenset((a, b)) in pairs) == components(signed, near)


def test_every_close_pair_has_a_chain_within_budget():
    ring, rng = Ring(4), np.random.default_rng(1)
    for _ in range(300):
        a = rng.integers(0, 2**63, 1, dtype=np.uint64)
        b = a ^ np.uint64(sum(1 << int(x) for x in rng.choice(64, 4, replace=False)))
        assert any(ring.linked(ring.turned(a, s) ^ ring.turned(b, s), s)[0] for s in range(ring.n))


def test_one_of_each_group_stays_and_empty_tables_pass(spark):
    rows = [(5, "same words here again", 1), (3, "same words here again", 2), (3, "same words here again", 2), (None, "same words here again", 3),
            (9, "something else entirely for once", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root int")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(3, "same words here again", 2), (9, "something else entirely for once", 4)]
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_groups_without_a_key_of_their_own_each_keep_one(spark):
    first, second, third, fourth = ("one two three four", "five six seven eight", "nine ten eleven twelve", "red green blue grey")
    rows = [(None, first), (None, first.upper()), (None, second), (5, third), (5, third.upper()), (5, fourth), (None, fourth), (6, fourth)]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text.lower()) for r in kept) == sorted([("None", first), ("None", second), ("5", third), ("5", fourth)])
