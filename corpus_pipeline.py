"""From raw documents to packed training sequences: poor texts, copies, near-copies and
repeated passages go, and what is left is packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payguard.llm.columns import unused
from payguard.llm.exact_copies import drop_exact_copies
from payguard.llm.near_copies import drop_near_copies
from payguard.llm.packing import pack_documents
from payguard.llm.quality import drop_poor
from payguard.llm.queries import quality_model, tokenizer_file
from payguard.llm.repeats import remove_repeats
from payguard.session import materialize
from payguard.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the quality classifier accepts."""
    return drop_poor(docs, quality_model(spark, docs, sf_dir))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return drop_near_copies(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    counts = unused(docs, "n_words"), unused(docs, "n_removed")
    return remove_repeats(docs, counts=counts).drop(*counts)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document's pieces, and the sequence and offset where each goes."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeats),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
