"""Filter interactions against a plain replay of every order, on texts made up for the test."""

import random
from itertools import permutations

from payguard.llm.filter_audit import filter_interactions


def plain_fails(rows):
    out = []
    for key, text, _ in rows:
        text = text or ""
        spaced = text
        for blank in "\t\n\x0b\x0c\r":
            spaced = spaced.replace(blank, " ")
        words = [w for w in spaced.split(" ") if w]
        fails = {"A"} if len(words) < 100 else set()
        fails |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
        fails |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text) else set()
        fails |= {"D"} if set(text) & set("#$%&*|") else set()
        fails |= {"E"} if key is not None and any(k is not None and k < key and (t or "") == text for k, t, _ in rows) else set()
        out.append(fails)
    return out


def plain_audit(rows, labels):
    fails, out = plain_fails(rows), []
    good, toxic = {k for k, q, _ in labels if q == 1}, {k for k, _, t in labels if t == 1}
    for part in {lang or "" for _, _, lang in rows}:
        mine = [(k, f) for (k, _, lang), f in zip(rows, fails) if (lang or "") == part]
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [k for k, f in left if name in f]
                left = [(k, f) for k, f in left if name not in f]
                shapley[name] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone), sum(name in f for _, f in mine) - len(gone),
                              sum(f == {name} for _, f in mine), sum(k in good for k in gone), sum(k in toxic for k in gone)))
        out += [(*s, shapley[s[1][s[2] - 1]]) for s in steps]
    return sorted(out)


def made_up_corpus():
    rng = random.Random(8)
    rows = [(1, None, "en"), (2, "", None), (3, "", "xx"), (None, "", "en"), (None, "w " * 120, None)]
    for key in range(10, 160):
        n = rng.choice([40, 99, 100, 101, 150])
        words = [f"w{rng.randrange(rng.choice([60, 4000]))}" for _ in range(n)]
        if rng.random() < 0.3:
            words = [w.upper() + "ABÉ" for w in words]
        if rng.random() < 0.2:
            words[3] += rng.choice("#$%&*|")
        rows.append((key, rng.choice([" ", "\n\t", " \x0b"]).join(words), rng.choice(["en", "de", None])))
        if rng.random() < 0.3:
            rows.append((rng.randrange(1000, 2000), rows[-1][1], "de"))
    rows.append(rows[-1])
    labels = [(key, rng.choice([0, 1, None]), rng.choice([0, 1])) for key, _, _ in rows if key and rng.random() < 0.6]
    return rows, list({k: (k, q, t) for k, q, t in labels}.values())


def test_every_order_equals_plain_replay(spark):
    rows, labels = made_up_corpus()
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, lang string, applied int, part string").repartition(4)
    got = filter_interactions(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, got.collect())) == plain_audit(rows, labels)


def test_clean_corpus_and_empty_table(spark):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    text = " ".join(f"w{i}" for i in range(150))
    clean = filter_interactions(spark.createDataFrame([(1, text, "en")], "doc_id long, text string, lang string"), labels).collect()
    assert len(clean) == 600 and all(r.kept == 1 and r.removed == r.redundant == r.shapley == 0 for r in clean)
    assert filter_interactions(spark.createDataFrame([], "doc_id long, text string, lang string"), labels).collect() == []
