"""Quality rules: repetition and length rules, then a calibrated n-gram classifier with a fixed threshold.

The classifier is trained on labelled documents, at most ``sample_rows`` of them; every document is
scored whole, in Arrow batches, without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonwise.llm.arrays import SPACED, SpanHasher, Words, add_text_columns, column, shingles, split_words, text_buffer
from cartonwise.llm.ngram_model import NgramModel, fit, hashed_sample, sample_features

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, good_probability double, kept boolean"
)


def _counts(data: np.ndarray, offsets: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    n = len(offsets) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    return {
        "n_words": words.counts,
        "word_chars": per_text(SPACED[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(SYMBOLS[data]),
        "n_dup_lines": np.bincount(_repeated_lines(data, offsets, words), minlength=n),
        "n_repeat_words": np.bincount(words.owners[_in_repeated_windows(words, 5)], minlength=n),
    }


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """The text of every line that has a word and equals an earlier line of its text."""
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    if len(starts) == 0:
        return starts
    ends = np.append(starts[1:], len(data))
    ends = ends - ((ends > starts) & (data[np.maximum(ends - 1, 0)] == 10))
    worded = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends = starts[worded], ends[worded]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    return owner[_again(owner, SpanHasher(data)(starts, ends))]


def _again(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions whose (owner, hash) stood at an earlier position."""
    order = np.lexsort((hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    return order[1:][same]


def _in_repeated_windows(words: Words, n: int) -> np.ndarray:
    """Flags of the words inside any window of ``n`` words that its text has twice or more."""
    hashes, at = shingles(words, n)
    owner = words.owners[at]
    order = np.lexsort((hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    twice = at[order[np.append(same, False) | np.insert(same, 0, False)]] if len(order) else at
    step = np.zeros(len(words.hashes) + n + 1, dtype=np.int64)
    np.add.at(step, twice, 1)
    np.add.at(step, twice + n, -1)
    return np.cumsum(step)[: len(words.hashes)] > 0


def train_quality_model(docs: DataFrame, labels: DataFrame, good: Column | None = None, id_col: str = "doc_id",
                        text_col: str = "text", sample_rows: int = 4_000) -> NgramModel:
    """Fit the classifier on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``good`` is the condition on ``labels`` for a good document: by default of quality and not toxic.
    A null label counts as not good; labels without a document are passed over.
    """
    good = F.coalesce((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0), F.lit(False)) if good is None else good
    marked = labels.filter(column(id_col).isNotNull()).select(column(id_col).alias("_id"), good.cast("double").alias("_good"))
    sample = F.broadcast(hashed_sample(marked, "_id", sample_rows))  # at most sample_rows pairs of numbers
    labelled = docs.select(column(id_col).alias("_doc"), column(text_col).alias("_text")).join(sample, F.col("_doc") == F.col("_id"))
    return fit(*sample_features(labelled, "_text", "_good"))


def apply_quality_rules(docs: DataFrame, model: NgramModel, text_col: str = "text", min_words: int = 10,
                        max_repeat_percent: int = 20, threshold: float = 0.5) -> DataFrame:
    """Add the counts, ``base_failed``, the model's probability and ``kept`` to every document.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in
    five-word windows that the text repeats. A document is kept if that did not fail and the model
    finds it good with at least ``threshold`` probability. Null and empty texts have no words and
    fail. Repeated rows get the same result each. Columns named like a new one are replaced.
    """

    def work(texts: pa.Array) -> list:
        data, offsets = text_buffer(texts)
        words = split_words(data, offsets, lower=False)
        counts = _counts(data, offsets, words)
        failed = (counts["n_words"] < min_words) | (100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"])
        chance = model.probabilities(data, offsets, split_words(data, offsets))
        return [*counts.values(), failed, chance, ~failed & (chance >= threshold)]

    return add_text_columns(docs, text_col, COLUMNS, work)
