"""Token ids, token files and packing against the tokenizer libraries, on texts made up for the test."""

import base64
import os
import random
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from payguard.llm.byte_bpe import ByteBpe, encode_documents
from payguard.llm.packing import pack_documents, sequence_patterns
from payguard.llm.perfect_hash import PerfectHash
from payguard.llm.token_files import Shard, read_token_files, write_token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS, WORDS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"), os.path.join(FOLDER, "word_bpe_49k.json")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = "aBthe é́İı ß½²Ⅷ  ''s'S \x1c\x85\xa0 ,.!…“”'ll0a9<|endoftext|>\U0001f600ñÑ_^`~×÷中文\t\n\n   #$HΣς\x00"

pytestmark = pytest.mark.skipif(not FOLDER, reason="needs the tokenizer files")


def odd_texts(n=400):
    rng = random.Random(4)
    texts = ["".join(rng.choice(ODD) for _ in range(rng.randrange(40))) for _ in range(n)]
    return [None, "", " ", "x" * 3000, "word " * 9000, *texts]


def packed(ids):
    return array("I", ids).tobytes()


def test_perfect_hash_is_one_to_one():
    keys = np.random.default_rng(0).integers(0, 2**63, 20000, dtype=np.uint64)
    index = PerfectHash.build(keys)
    assert sorted(index.places(keys).tolist()) == list(range(len(keys)))
    assert [index.place(int(k)) for k in keys[:500]] == index.places(keys[:500]).tolist()
    assert PerfectHash.build(np.zeros(0, np.uint64)).place(5) == -1


def test_byte_bpe_equals_the_library_and_decodes(spark):
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = list(enumerate(odd_texts())) + [(None, "a b"), (3, "a b")]
    got = encode_documents(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string"), RANKS).collect()
    want = sorted(((k, packed(library.encode_ordinary(t or "")), (t or "").encode()) for k, t in rows), key=str)
    assert sorted(((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got), key=str) == want


def test_merging_alone_gives_the_same_ids():
    with open(RANKS, "rb") as f:
        bpe = ByteBpe(f.read())
    assert all(bpe.merged(token) == [rank] for token, rank in list(bpe.ranks.items())[::97])


def test_token_files_hold_every_document_in_key_order(spark, tmp_path):
    library = Tokenizer.from_file(WORDS)
    library.encode_special_tokens = True
    rows = [(7 * i % 1009 - 50, t) for i, t in enumerate(odd_texts())] + [(None, "a"), (5000, "b b"), (5000, "b b")]
    ids = lambda t: library.encode(t or "", add_special_tokens=False).ids + [1]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    manifest = write_token_files(docs, WORDS, folder=str(tmp_path / "files"))
    want, start = [], 0
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        want.append((key, start, len(ids(text)), zlib.crc32(packed(ids(text)))))
        start += len(ids(text))
    assert sorted((tuple(r) for r in read_token_files(manifest).collect()), key=lambda r: r[1]) == want
    shards = [Shard.open(r.data_file, r.index_file) for r in manifest.collect()]
    for key, text in rows[:50]:
        found = [x for s in shards if (x := s.get(key)) is not None]
        assert [x.tolist() for x in found] == [ids(text)]
    assert all(s.get(123456789) is None for s in shards)
    assert read_token_files(write_token_files(docs.limit(0), WORDS, folder=str(tmp_path / "none"))).count() == 0


def test_packed_sequences_hold_every_piece_without_gaps(spark):
    library = Tokenizer.from_file(WORDS)
    library.encode_special_tokens = True
    rows = list(enumerate(odd_texts())) + [(None, "a"), (5, "x"), (5, "x")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, length int")
    got = pack_documents(docs, WORDS, with_ids=True).collect()
    want = []
    for key, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        want += [(key, i // 4096, i, len(ids[i:i + 4096]), zlib.crc32(packed(ids[i:i + 4096]))) for i in range(0, len(ids), 4096)]
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got), key=str) == sorted(want, key=str)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= -(-sum(w[3] for w in want) // 4096) + 1
    assert pack_documents(docs.limit(0), WORDS).count() == 0


@pytest.mark.parametrize("low,high,slack", [(1, 1500, 1.001), (1, 4096, 1.01), (1366, 2048, 1.0)])
def test_patterns_serve_the_histogram_with_few_sequences(low, high, slack):
    lengths = np.random.default_rng(2).integers(low, high + 1, 20000)
    counts, got = np.bincount(lengths, minlength=4097), np.zeros(4097, int)
    patterns = sequence_patterns(counts, rounds=6)
    for pattern, times in patterns:
        assert sum(pattern) <= 4096
        np.add.at(got, list(pattern), times)
    assert (got == counts).all()
    bound = len(lengths) / 2 if low > 4096 / 3 else lengths.sum() / 4096
    assert sum(t for _, t in patterns) <= bound * slack + 1
