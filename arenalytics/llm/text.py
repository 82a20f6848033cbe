"""Words and rolling hashes of texts, shared by the corpus operators.

The functions work on UTF-8 bytes inside one task: splitting and lower-casing
bytes touches ASCII only, which is what the word definitions ask for, and is
several times faster than regular expressions over characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)


def texts_of(column: pa.Array) -> list[bytes]:
    """Values of a binary column; NULL becomes the empty text."""
    return [value or b"" for value in column.to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut incoming batches into runs of at most ``rows`` rows, so that what a
    task derives from its texts stays small beside the texts themselves."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, equal on every machine."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive words, from the hashes of the words.

    Empty when there are fewer than ``n`` words.
    """
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, n):
        out *= MIX
        out ^= out >> SHIFT
        out += hashes[k : k + count]
    out *= MIX
    out ^= out >> SHIFT
    return out
