"""A logistic model on hashed word and character n-grams, trained on a bounded sample of labelled texts.

A text's features are the n-grams it contains, present or not: single lower-cased words, pairs of
words, and runs of four and of six bytes, hashed into ``BUCKETS`` buckets. Training keeps the buckets
whose presence tells good from bad texts beyond chance, fits a logistic regression on those, and calibrates
its probabilities on a held-out fifth of the sample (Platt scaling). The fitted model is a few
thousand numbers whatever the corpus size, so it travels inside the scoring function.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonwise.llm.arrays import LOWER, Words, column, mix, slices, split_words, text_buffer

BUCKETS = 1 << 20
BYTE_RUNS = (4, 6)
#: Buckets are chosen in rounds, each for the errors that the earlier ones leave; this bounds the model.
ROUNDS, ROUND_FEATURES = 5, 160


def word_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, with the text each is in."""
    owners = words.owners
    same = owners[1:] == owners[:-1]
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])[same]
    hashes = np.concatenate([words.hashes, pairs])
    return (hashes >> np.uint64(44)).astype(np.int64), np.concatenate([owners, owners[1:][same]])


def byte_buckets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of ``n`` bytes (at most 8) within a text, with the byte position of each."""
    if len(data) < n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    low = np.concatenate([LOWER[data], np.zeros(8, dtype=np.uint8)])
    grams = np.empty((len(data) + 7) // 8 * 8, dtype=np.uint64)
    for k in range(8):
        grams[k::8] = np.frombuffer(low[k : k + len(grams[k::8]) * 8].tobytes().ljust(len(grams[k::8]) * 8, b"\0"), dtype="<u8")
    grams = grams[: len(data) - n + 1] << np.uint64(64 - 8 * n)
    inside = np.ones(len(grams), dtype=bool)
    for back in range(1, n):
        cut = offsets[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(grams))]] = False
    at = np.flatnonzero(inside)
    return ((grams[at] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64), at


def present_buckets(data: np.ndarray, offsets: np.ndarray, words: Words, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) pairs present, each once; ``chosen`` (one flag per bucket) keeps only its buckets."""
    by_word, owner = word_buckets(words)
    if chosen is not None:
        on = chosen[by_word]
        by_word, owner = by_word[on], owner[on]
    keys = [owner * BUCKETS + by_word]
    for n in BYTE_RUNS:
        bucket, at = byte_buckets(data, offsets, n)
        if chosen is not None:
            on = chosen[bucket]
            bucket, at = bucket[on], at[on]
        keys.append((np.searchsorted(offsets, at, side="right") - 1) * BUCKETS + bucket)
    keys = np.unique(np.concatenate(keys))
    return keys // BUCKETS, keys % BUCKETS


@dataclass(frozen=True)
class NgramModel:
    """Bucket weights (0 for buckets not kept), intercept, and the calibration line."""

    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    shift: float = 0.0

    def __getstate__(self):
        at = np.flatnonzero(self.weights)
        return at, self.weights[at], self.intercept, self.slope, self.shift

    def __setstate__(self, state):
        weights = np.zeros(BUCKETS)
        weights[state[0]] = state[1]
        for name, value in zip(("weights", "intercept", "slope", "shift"), (weights, *state[2:])):
            object.__setattr__(self, name, value)

    def probabilities(self, data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
        """Calibrated probability that each text is good."""
        text, bucket = present_buckets(data, offsets, words, self.weights != 0)
        score = self.intercept + np.bincount(text, self.weights[bucket], minlength=len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 12) -> tuple[np.ndarray, float]:
    """Ridge-penalised logistic regression for targets between 0 and 1, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32), -20, 20)))
        spread = np.maximum(p * (1 - p), 1e-4).astype(np.float32)
        step = np.linalg.solve((x.T * spread) @ x + np.diag(ridge), x.T @ (p - y).astype(np.float32) + ridge * w)
        w = w - step
        if np.abs(step).max() < 1e-3:
            break
    return w[:-1], float(w[-1])


def fit(texts: list[np.ndarray], targets: np.ndarray) -> NgramModel:
    """Fit on one array of present buckets per text; ``targets`` are chances of being good, 0 to 1.

    With no texts, or targets that are all alike, the model returns their mean for every text.
    """
    targets = np.asarray(targets, dtype=float)
    n = len(targets)
    mean = float(np.clip(targets.mean() if n else 1.0, 1e-3, 1 - 1e-3))
    flat = NgramModel(np.zeros(BUCKETS), float(np.log(mean / (1 - mean))))
    if n == 0 or np.ptp(targets) < 1e-9:
        return flat
    held = np.arange(n) % 5 == 4
    train = ~held
    chance, kept, x = np.full(n, mean), np.zeros(0, dtype=np.int64), None
    w, b = np.zeros(0), flat.intercept
    for _ in range(ROUNDS):
        # How far the errors made so far, summed over the texts with a bucket, lie from chance.
        error, noise = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for i in np.flatnonzero(train):  # a text has each of its buckets once
            error[texts[i]] += targets[i] - chance[i]
            noise[texts[i]] += chance[i] * (1 - chance[i])
        distance = np.abs(error) / np.sqrt(noise + 1)
        distance[kept] = 0
        new = np.argpartition(-distance, ROUND_FEATURES)[:ROUND_FEATURES]
        new = new[distance[new] > 3.5]
        if len(new) == 0:
            break
        kept = np.concatenate([kept, new])
        place = np.full(BUCKETS, -1)
        place[kept] = np.arange(len(kept))
        x = np.zeros((n, len(kept)), dtype=np.float32)
        for i, buckets in enumerate(texts):
            found = place[buckets]
            x[i, found[found >= 0]] = 1
        w, b = _logistic(x[train], targets[train], penalty=1.0)
        chance = 1 / (1 + np.exp(-np.clip(x @ w + b, -20, 20)))
    if len(kept) == 0:
        return flat
    score = (x[held] @ w + b)[:, None]
    slope, shift = _logistic(score, targets[held], penalty=1.0) if held.sum() >= 50 else (np.ones(1), 0.0)
    weights = np.zeros(BUCKETS)
    weights[kept] = w
    return NgramModel(weights, b, float(max(slope[0], 0.1)), shift)


def sample_features(texts: DataFrame, text_col: str, target_col: str) -> tuple[list[np.ndarray], np.ndarray]:
    """Bring the present buckets and the target of each row to the driver; bound the rows beforehand."""
    source = texts.select(column(text_col).cast("string").alias("text"), column(target_col).cast("double").alias("target"))

    def run(batches):
        for part in slices(batches, "text"):
            data, offsets = text_buffer(part.column("text"))
            text, bucket = present_buckets(data, offsets, split_words(data, offsets))
            cuts = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(bucket.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([lists, part.column("target")], names=["buckets", "target"])

    table = source.mapInArrow(run, "buckets array<int>, target double").toArrow()
    texts = []
    for lists in table.column("buckets").chunks:
        edges, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        texts += [values[a:b] for a, b in zip(edges, edges[1:])]
    return texts, table.column("target").to_numpy()


def hashed_sample(df: DataFrame, key_col: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, chosen by a hash of the key, so that every run takes the same ones."""
    return df.orderBy(F.xxhash64(column(key_col)), column(key_col)).limit(rows)
