"""The corpus stages together, and the corpus jobs against plain recomputation on the sample tables."""

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payguard.llm import queries
from payguard.llm.labelled import sampled_texts
from payguard.llm.near_copies import fingerprint
from payguard.sources.tables import read_table

from ..conftest import data_dir
from .test_repeats import plain_removal

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs the tokenizer files")
#: Columns that a caller's table may have, named like those the stages use inside.
CLASHING = ["block", "Text_Digest", "kept_key", "kept_digest", "row_key", "kept_row", "quality_score", "n_words", "n_removed", "_block",
            "_row", "_kept", "_text", "_quality"]


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, base):
    return {r.doc_id: r.text for r in read_table(spark, base, "documents").select("doc_id", "text").collect()}


def test_stages_keep_columns_and_clean_documents(spark, base, texts):
    docs = read_table(spark, base, "documents").withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in CLASHING})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, base)
        assert out.columns == docs.columns, name
        rows = out.collect()
        assert 0.5 * docs.count() < len(rows) == len({r.doc_id for r in rows}), name
        assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING), name
        if name != "repeated passages":
            assert all(r.text == texts[r.doc_id] for r in rows), name


def test_pipeline_packs_what_the_stages_keep(spark, base):
    rows = corpus_pipeline.run(spark, base).collect()
    ends = {}
    for r in rows:
        ends.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in ends.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 4096


def test_quality_and_language_jobs(spark, base, texts):
    quality = queries.document_quality(spark, base).collect()
    labels = {r.doc_id: r.quality for r in read_table(spark, base, "labels").collect()}
    assert {r.doc_id for r in quality} == set(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in quality)
    known = [(r.predicted, labels[r.doc_id]) for r in quality if r.held_out and r.doc_id in labels]
    assert sum(a == b for a, b in known) >= 0.9 * len(known)
    langs = {r.doc_id: r.lang for r in read_table(spark, base, "documents").collect()}
    found = [r for r in queries.document_languages(spark, base).collect() if r.held_out and langs[r.doc_id] and r.lang_pred != "und"]
    assert sum(r.lang_pred == langs[r.doc_id] for r in found) >= 0.9 * len(found)


def test_copy_and_repeat_jobs(spark, base, texts):
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    last = {}
    for key, text in texts.items():
        last[text or ""] = max(key, last.get(text or "", key))
    assert {r.doc_id: (r.keep_id, r.text_sha256) for r in queries.document_exact_copies(spark, base).collect()} == {
        k: (last[t or ""], sha(t or "")) for k, t in texts.items()}
    assert {r.doc_id: r.fingerprint for r in queries.document_near_copies(spark, base).collect()} == {
        k: f"{fingerprint(t):016x}" for k, t in texts.items()}
    got = sorted(map(tuple, queries.document_repeats(spark, base).collect()))
    assert got == sorted((k, n, gone, sha(kept)) for k, n, gone, kept in plain_removal(list(texts.items()), 13))


def test_token_jobs(spark, base, texts):
    ids = {r.doc_id: r for r in queries.document_byte_ids(spark, base).collect()}
    assert {k: r.decoded_sha256 for k, r in ids.items()} == {k: hashlib.sha256((t or "").encode()).hexdigest() for k, t in texts.items()}
    files = sorted(queries.document_token_files(spark, base).collect())
    assert [r.doc_id for r in files] == sorted(texts)
    assert [r.start for r in files] == [sum(r.n_tokens for r in files[:i]) for i in range(len(files))]
    pieces = {}
    for r in queries.document_sequences(spark, base).collect():
        pieces[r.doc_id] = pieces.get(r.doc_id, 0) + r.length
    assert pieces == {r.doc_id: r.n_tokens for r in files}


def test_sample_of_labelled_texts_stays_bounded_when_keys_repeat(spark):
    docs = spark.createDataFrame([(i % 3, f"t{i}") for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(3)], "doc_id long, label int")
    assert sampled_texts(docs, labels, 2).count() == 2


def test_rare_labels_take_their_turns(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "concat('t', id) as text", "if(id % 1000 = 7, 'rare', 'common') as label")
    found = sampled_texts(docs, docs.select("doc_id", "label"), 40, even=True).groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in found} == {"rare": 5, "common": 35}

