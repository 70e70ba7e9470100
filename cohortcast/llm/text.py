"""Utilities for words, shingles and code points, and an Arrow UDF wrapper for text columns.

Throughout this subpackage, words are delimited by ASCII whitespace.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_SEED = 42
SLICE_SIZE = 1 << 20
N_CODE_POINTS = 0x110000

_SPACE = re.compile(rb"\s")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in a text; 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD)).cast("long")


def text_key(text: Column | str) -> Column:
    """Hash a text to a 64-bit key, treating null as empty."""
    return F.xxhash64(null_to_empty(text))


def text_digest(text: Column | str) -> Column:
    """Compute a 128-bit digest, avoiding the collisions ``text_key`` has over billions of texts."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32))


def bounded_slices(sizes: np.ndarray, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        offset = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, offset + limit, "right")))
        yield slice(start, stop)
        start = stop


def map_texts(
    kernel: Callable[..., pa.Array], return_type: str, *texts: Column | str
) -> Column:
    """Apply ``kernel`` to Arrow arrays of whole texts, one array per column, 1 MB at a time.

    The kernel receives valid UTF-8, with nulls replaced by empty strings. The UDF is marked
    nondeterministic only to stop Spark from re-evaluating it for a filter on its result.
    """

    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            sizes = sum(np.diff(utf8_buffers(column)[1]) for column in columns)
            for row_slice in bounded_slices(sizes + 1):
                yield kernel(*(column[row_slice] for column in columns))
        # Workers are reused and would otherwise retain the memory allocated by their largest task.
        pa.default_memory_pool().release_unused()

    udf = F.arrow_udf(apply_kernel, return_type).asNondeterministic()
    return udf(*(F.make_valid_utf8(null_to_empty(text)) for text in texts))


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> str:
    """Return a string of every code point in order, with surrogates replaced by U+FFFD."""
    return (
        np.arange(N_CODE_POINTS, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def shingle_hashes(
    text: bytes, width: int, chunk_bytes: int = 1 << 18
) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all ``width``-word shingles, space-joined and ASCII-lowercased.

    A text with fewer words has one shingle, and a text with no words has none. Hashes are yielded
    per chunk of about ``chunk_bytes`` of input, to limit memory overhead on very long texts.
    """
    words, start, is_short = [], 0, True
    while start < len(text):
        delimiter = _SPACE.search(text, start + chunk_bytes)
        stop = delimiter.end() if delimiter else len(text)
        words += text[start:stop].lower().split()
        start, n_shingles = stop, len(words) - width + 1
        if n_shingles > 0:
            shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
            hashes = map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
            yield np.fromiter(hashes, np.uint64, n_shingles)
            words, is_short = words[n_shingles:], False
    if words and is_short:
        yield np.array([xxh64_intdigest(b" ".join(words), SHINGLE_SEED)], np.uint64)
