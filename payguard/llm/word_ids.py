"""Token ids of whole texts from a saved tokenizer, one distinct word at a time."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .distinct import joined_ids, slices_of

#: Closes each document in training data.
END_ID = 1
#: Distinct words a worker remembers before it starts afresh; bounds its memory, not the result.
REMEMBERED = 500_000

# Letters with one lower-case form and ASCII punctuation but the apostrophe: the tokenizer cuts where one meets the other.
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-įı-ɏ!-&(-/:-@\[-`{-~]+")
_PARTS = re.compile(r"[!-&(-/:-@\[-`{-~]+|[^!-&(-/:-@\[-`{-~]+")


class WordIds:
    """Packed little-endian 32-bit ids of texts.

    It serves tokenizers that lower-case, drop white space and encode what stands between by
    itself, so a text's ids are its words' ids in order, and each distinct word is encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.bytewise = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {"": b""}

    def _part(self, part: str) -> bytes:
        bytewise = part if part.isascii() else self.bytewise.pre_tokenize_str(part)[0][0]
        ids = array("I", [t.id for t in self.tokenizer.model.tokenize(bytewise)]).tobytes()
        if len(self.known) >= REMEMBERED:
            self.known = {"": b""}
        self.known[part] = ids
        return ids

    def word(self, word: str) -> bytes:
        """Ids of a word without ASCII white space."""
        ids = self.known.get(word)
        if ids is not None:
            return ids
        if _PLAIN.fullmatch(word):
            word = word.lower()
            if word.isalpha():
                return self.known.get(word) or self._part(word)
            return b"".join([self.known.get(p) or self._part(p) for p in _PARTS.findall(word)])
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn, closed by the end id; null counts as empty."""
        for some in slices_of(texts):
            ids, ends = joined_ids(pc.ascii_split_whitespace(some), self.word)
            start = 0
            for end in ends.tolist():
                yield np.append(ids[start:end], np.uint32(END_ID))
                start = end


_loaded: dict[int, WordIds] = {}


def word_ids(content: bytes) -> WordIds:
    """This worker's encoder for a tokenizer file's content, kept from task to task."""
    if hash(content) not in _loaded:
        import tempfile

        with tempfile.NamedTemporaryFile(suffix=".json") as f:
            f.write(content)
            f.flush()
            _loaded[hash(content)] = WordIds(f.name)
    return _loaded[hash(content)]
