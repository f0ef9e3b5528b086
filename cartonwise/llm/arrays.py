"""Whole-text work on Arrow batches with numpy: words, their hashes, and adding columns to a table.

Texts stay one byte buffer per batch; no Python object is made per word. Word and span identity is
a 64-bit hash: a polynomial over randomly spread byte codes, taken from prefix sums, then mixed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one multiply-xorshift round each way)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words between ASCII white space: any byte but space and 9-13.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, *range(9, 14)]] = False

#: Words of ASCII letters, digits and everything beyond ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen by this process."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def at_least(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))


class SpanHasher:
    """Hashes of any byte spans of one buffer, in constant time each after one pass."""

    def __init__(self, data: np.ndarray):
        _Powers.at_least(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * _Powers.up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _Powers.down[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words of several texts: byte spans, hashes, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and each text's offset; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Maximal runs of word bytes within each text."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    hashes = SpanHasher(LOWER[data] if lower else data)(starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def shingles(words: Words, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and the index of each run's first word.

    With ``short``, a text of fewer words (but not none) has one run: all its words.
    """
    total, sizes = len(words.hashes), words.counts
    place = np.arange(total) - np.repeat(words.first[:-1], sizes)
    left = np.repeat(sizes, sizes) - place
    at = np.flatnonzero((left >= n) | ((place == 0) if short else False))
    length = np.minimum(left[at], n)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(n):
        on = length > k
        out[on] = mix(out[on] * _BASE + words.hashes[at[on] + k])
    return out, at


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most`` bytes of text; a longer text stands alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto


def without(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Columns of ``df`` that are not among ``names``, whatever their letter case."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def column(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def add_text_columns(docs: DataFrame, text_col: str, fields: str, work: Callable[[pa.Array], list], keep_text: bool = True) -> DataFrame:
    """``docs`` with the columns ``fields`` (a DDL string), which ``work`` makes from whole texts.

    ``work`` gets a string array and returns one array per field. A column of the input that has the
    name of a new one is replaced. Rows stay in their partitions; nothing is shuffled.
    """
    added: StructType = _parse_datatype_string(fields)
    kept = without(docs, added.names)
    passed = [c for c in kept if keep_text or c != text_col]
    source = docs.select(*(column(c) for c in kept), column(text_col).cast("string").alias("_whole_text"))
    schema = StructType([source.schema[c] for c in passed] + added.fields)

    def run(batches):
        for part in slices(batches, "_whole_text"):
            new = work(part.column("_whole_text"))
            yield pa.RecordBatch.from_arrays([part.column(c) for c in passed] + [pa.array(x) for x in new], names=schema.names)

    return source.mapInArrow(run, schema)
