"""Quality classifier from weak labels: heuristics vote, their accuracies are estimated, a scorer learns.

Each labeller says good, bad or nothing about a document. Documents with equal votes are counted
together, so whatever the corpus size, expectation-maximisation runs on at most three to the power of
the number of labellers counts. It estimates how often each labeller gives each vote for good and for
bad documents. The posterior chance of being good then serves as the target of a linear scorer on
hashed n-grams, which generalises to documents on which the labellers say nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonwise.llm.arrays import add_text_columns, column, split_words, text_buffer
from cartonwise.llm.ngram_model import NgramModel, fit, hashed_sample, sample_features

BAD, GOOD, SILENT = 1, 0, 2
#: What a document without a review counts in the estimation, if others have one.
UNREVIEWED_WEIGHT = 0.1

#: Common English words of abuse, in alphabetical order.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")


def _vote(bad: Column, good: Column | None = None) -> Column:
    vote = F.when(bad, BAD)
    return (vote if good is None else vote.when(good, GOOD)).otherwise(SILENT)


def heuristic_votes(text: Column) -> dict[str, Column]:
    """Votes of the labellers that read the text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.length(text)
    count = lambda letters: chars - F.length(F.translate(text, letters, ""))
    words = count(" \n\t") + 1
    distinct = F.size(F.array_distinct(F.split(F.translate(text, "\n\t", "  "), " ")))
    symbols, marks, capitals = count("#*$%&|<>"), count("0123456789!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"), count("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return {
        "length": _vote(words < 10, words >= 100),
        "symbols": _vote(symbols > 0.1 * words, symbols == 0),
        "marks": _vote(marks > 0.1 * chars, marks < 0.06 * chars),
        "capitals": _vote(capitals > 0.3 * chars, capitals < 0.05 * chars),
        "sentences": _vote(words > 60 * (count(".!?") + 1), words < 40 * count(".!?")),
        "repetition": _vote(distinct < 0.3 * words, distinct > 0.5 * words),
        "insults": _vote(F.lower(text).rlike(r"\b(" + "|".join(INSULTS) + r")\b")),
    }


@dataclass(frozen=True)
class LabelModel:
    """Chance of each vote (bad, good, none) by labeller for good and bad documents, and the share of good ones."""

    votes: np.ndarray  # labeller, class (0 good, 1 bad), vote
    good_share: float

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Chance that a document with these votes (one row per pattern) is good."""
        logs = np.log(self.votes)
        good, bad = (sum(logs[j, c, patterns[:, j]] for j in range(patterns.shape[1])) for c in (0, 1))
        odds = np.clip(bad - good + np.log((1 - self.good_share) / self.good_share), -50, 50)
        return 1 / (1 + np.exp(odds))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100, trusted: int | None = None) -> LabelModel:
    """Expectation-maximisation over vote patterns, at first taking a document with any bad vote for bad.

    The votes of labeller number ``trusted`` are taken as the truth. If it gave both kinds, the first
    estimate comes from the documents that it voted on, and the others count ``UNREVIEWED_WEIGHT`` each in
    later ones, so that their number does not drown what is known.
    """
    said = patterns[:, trusted] if trusted is not None else np.full(len(patterns), SILENT)
    settle = lambda chance: np.select([said == GOOD, said == BAD], [1.0, 0.0], chance)
    chance = settle(np.where((patterns == BAD).any(axis=1), 0.1, 0.9))
    total, both = counts, (said == GOOD).any() and (said == BAD).any()
    for step in range(rounds):
        counts = total * np.where(said == SILENT, UNREVIEWED_WEIGHT * (step > 0), 1.0) if both else total
        share = float(np.clip((chance @ counts + 1) / (counts.sum() + 2), 1e-3, 1 - 1e-3))
        votes = np.empty((patterns.shape[1], 2, 3))
        for j in range(patterns.shape[1]):
            for c, weight in enumerate((chance * counts, (1 - chance) * counts)):
                seen = np.bincount(patterns[:, j], weight, minlength=3) + 0.5
                votes[j, c] = seen / seen.sum()
        model = LabelModel(votes, share)
        new = settle(model.posterior(patterns))
        if np.abs(new - chance).max(initial=0) < 1e-6:
            break
        chance = new
    return model


def train_quality_scorer(docs: DataFrame, reviews: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                         sample_rows: int = 6_000) -> tuple[LabelModel, NgramModel]:
    """Estimate the labellers' accuracies on all documents, then fit the scorer on a sample.

    ``reviews`` (id, good) is one more labeller that covers some documents; one bad review of several makes
    a document bad. The scorer learns the labellers' joint verdict on at most ``sample_rows`` documents,
    chosen by a hash of their id. Up to half of them are reviewed ones, the others come from all documents.
    Of rows that share an id, one is learned from.
    """
    votes = heuristic_votes(column(text_col))
    ids = docs.select(column(id_col).alias("_id")).filter("_id IS NOT NULL").distinct()
    if reviews is None:
        said = ids.limit(0).select(F.col("_id").alias("_review"), F.lit(SILENT).alias("_said"))
        sample = hashed_sample(ids, "_id", sample_rows)
    else:
        said = reviews.filter(F.col("good").isNotNull()).groupBy(column(id_col).alias("_review")).agg(
            F.when(F.bool_and("good"), GOOD).otherwise(BAD).alias("_said"))
        reviewed = ids.join(said, F.col("_id") == F.col("_review"), "left_semi")
        sample = hashed_sample(ids, "_id", sample_rows // 2).union(hashed_sample(reviewed, "_id", sample_rows // 2)).distinct()

    def judged(rows: DataFrame) -> DataFrame:
        return rows.join(said, F.col("_doc") == F.col("_review"), "left").withColumn(
            "_votes", F.concat("_votes", F.array(F.coalesce("_said", F.lit(SILENT)))))

    voted = docs.select(column(id_col).alias("_doc"), F.array(*votes.values()).alias("_votes"))
    rows = judged(voted).groupBy("_votes").count().collect()  # at most 3 ** 8 rows
    patterns = np.array([r["_votes"] for r in rows], dtype=np.int64).reshape(len(rows), len(votes) + 1)
    model = estimate_accuracies(patterns, np.array([r["count"] for r in rows], dtype=float), trusted=len(votes))

    # Only the sampled texts are voted on again.
    chosen = docs.select(column(id_col).alias("_doc"), column(text_col).alias("_text"))
    chosen = chosen.join(F.broadcast(sample), F.col("_doc") == F.col("_id")).dropDuplicates(["_doc"])
    chosen = judged(chosen.withColumn("_votes", F.array(*heuristic_votes(F.col("_text")).values())))
    # Votes travel as one number, the posterior of each pattern is looked up here.
    code = F.aggregate("_votes", F.lit(0), lambda n, v: n * 3 + v)
    features, codes = sample_features(chosen.select("_text", code.alias("_code")), "_text", "_code")
    digits = np.stack([(codes.astype(np.int64) // 3**k) % 3 for k in reversed(range(len(votes) + 1))], axis=1)
    return model, fit(features, model.posterior(digits))


def score_quality(docs: DataFrame, scorer: NgramModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``good_probability`` and ``kept`` (at least ``threshold``) to every document.

    Null and empty texts get the probability of a text without any known n-gram. Repeated rows get the
    same result each; columns of the input named like a new one are replaced.
    """

    def work(texts: pa.Array) -> list:
        data, offsets = text_buffer(texts)
        chance = scorer.probabilities(data, offsets, split_words(data, offsets))
        return [chance, chance >= threshold]

    return add_text_columns(docs, text_col, "good_probability double, kept boolean", work)
