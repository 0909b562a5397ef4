"""Corpus jobs ``(spark, folder) -> DataFrame`` over the tables documents, labels and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .byte_bpe import encode_documents
from .centroids import cluster_vectors
from .exact_copies import exact_copy_groups
from .filter_audit import filter_interactions
from .labelled import remainder
from .languages import fit_languages, label_languages
from .near_copies import near_copy_groups
from .packing import pack_documents
from .quality import THRESHOLD, Neighbours, fit_quality, score_quality
from .repeats import remove_repeats
from .search import top_matches
from .shards import balanced_shards
from .shared_shingles import overlap_groups
from .token_files import read_token_files, write_token_files

QUALITY_FOLDS, LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 5, 4, 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_model(spark: SparkSession, docs: DataFrame, base: str) -> Neighbours:
    """Fitted on the labels outside the held-out fold."""
    labels = read_table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    return fit_quality(docs, labels.where(remainder("doc_id", QUALITY_FOLDS) != 0))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """How good each document's text is, to choose what to train on."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, docs, base), name="score")
    return scored.select("doc_id", (remainder("doc_id", QUALITY_FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are near-copies of each other, to train on one of each."""
    return near_copy_groups(read_table(spark, base, "documents"))


def document_byte_ids(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level token ids of each document, and proof that they decode to its text."""
    ids = encode_documents(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))
    return ids.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to binary files, and list what the files hold."""
    return read_token_files(write_token_files(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers)))


def document_exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays."""
    return exact_copy_groups(read_table(spark, base, "documents"))


def document_sequences(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document goes in the fewest training sequences."""
    return pack_documents(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def embedding_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, to look into the corpus."""
    vectors = read_table(spark, base, "embeddings")
    return top_matches(vectors, vectors.where("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Each document's language and the stretches of text in each language."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    model = fit_languages(docs, docs.select("doc_id", F.col("lang").alias("label")).where(~held_out))
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Deal documents into even shards with equal texts side by side."""
    return balanced_shards(read_table(spark, base, "documents"))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    cut = remove_repeats(read_table(spark, base, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Which documents share most of their shingles, and which one of them stays."""
    return overlap_groups(read_table(spark, base, "documents"))


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Sixteen clusters of vectors, to see what the corpus is made of."""
    return cluster_vectors(read_table(spark, base, "embeddings"))


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """What each text filter removes in every order of the filters, to choose which to keep."""
    return filter_interactions(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
