"""Ids of many texts from the ids of their distinct pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; a longer text is handled alone.
SLICE_BYTES = 4 << 20


def slices_of(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive runs of texts of a few megabytes each, nulls as empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def joined_ids(pieces: pa.Array, ids_of: Callable[[str], bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts given as lists of pieces, one text after another, and where each text ends.

    ``ids_of`` gives a piece's packed 32-bit ids; it is asked once for each distinct piece.
    """
    coded = pieces.flatten().dictionary_encode()
    packed = [ids_of(p) for p in coded.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    flat = np.frombuffer(b"".join(packed), "<u4")
    starts = np.cumsum(sizes) - sizes
    codes = coded.indices.to_numpy()
    each = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(each)])
    places = np.repeat(starts[codes] - ends[:-1], each) + np.arange(ends[-1])
    bounds = pieces.offsets.to_numpy()
    return flat[places], ends[bounds[1:] - bounds[0]]
