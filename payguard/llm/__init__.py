"""Operators that prepare text corpora for language-model training: quality and language
labels, exact and near duplicates, repeated passages, token ids, packing, search, shards."""
