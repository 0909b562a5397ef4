"""Passage removal against a plain search, on small texts made up for the test."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from payguard.llm.repeats import Windows, had_earlier, remove_repeats, window_order


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_removal(rows, width):
    starts = {}
    for key, text in rows:
        words = words_of(text)
        for i in range(len(words) - width + 1):
            if key is not None:
                w = tuple(words[i:i + width])
                starts[w] = min(key, starts.get(w, key))
    out = []
    for key, text in rows:
        words, gone = words_of(text), set()
        for i in range(len(words) - width + 1):
            if key is not None and starts[tuple(words[i:i + width])] < key:
                gone.update(range(i, i + width))
        out.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def test_removal_equals_plain_search(spark):
    rng = random.Random(2)
    word = lambda: rng.choice("aé b ccc d1 ß").strip() or "x"
    passages = [[word() + str(rng.randrange(50)) for _ in range(rng.randrange(10, 60))] for _ in range(6)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "one two"), (None, " ".join(passages[0])), (900, " ".join(passages[1])), (901, "\t".join(passages[1]))]
    for i in range(60):
        words = [word() + str(rng.randrange(1000)) for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            p, at = rng.choice(passages), rng.randrange(len(words) + 1)
            a = rng.randrange(len(p))
            words[at:at] = p[a:a + rng.randrange(5, 40)]
        rows.append((10 + rng.randrange(500), rng.choice([" ", "  ", "\n"]).join(words)))
    rows.append(rows[-1])
    docs = spark.createDataFrame([(k, t, "x", 1.5) for k, t in rows], "doc_id long, text string, n_words string, extra double")
    out = remove_repeats(docs)
    assert out.columns == ["doc_id", "text", "extra", "n_words", "n_removed"]
    got = out.collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, " ".join(words_of(r.text))) for r in got), key=str) == plain_removal(rows, 13)
    texts = {(k, t) for k, t in rows}
    assert all((r.doc_id, r.text) in texts for r in got if not r.n_removed)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_windows_that_share_the_first_hash_are_told_apart():
    main, check = np.array([7, 7, 3, 7, 7], np.uint64), np.array([1, 2, 5, 1, 2], np.uint32)
    order, new = window_order(main, check)
    assert order.tolist() == [2, 0, 3, 1, 4] and new.tolist() == [True, True, False, True, False]
    assert window_order(main[:0], check[:0])[0].tolist() == []


def test_a_block_of_windows_takes_little_memory():
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(2000)) for _ in range(100)]
    tracemalloc.start()
    try:
        found = Windows(pa.chunked_array([range(100)]), pa.chunked_array([texts]), 13, 12)
        assert tracemalloc.get_traced_memory()[1] < 75 * found.sizes.sum()
        tracemalloc.reset_peak()
        before = tracemalloc.get_traced_memory()[0]
        assert not had_earlier(found.windows, found.checks, found.owner).any()
        assert tracemalloc.get_traced_memory()[1] - before < 20 * found.sizes.sum()
    finally:
        tracemalloc.stop()
