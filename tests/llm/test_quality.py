"""Quality rules against brute-force counts; both classifiers on held-out labels; estimated accuracies."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cartonwise.llm.ngram_model import fit
from cartonwise.llm.quality_rules import apply_quality_rules, train_quality_model
from cartonwise.llm.weak_labels import BAD, GOOD, SILENT, estimate_accuracies, score_quality, train_quality_scorer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    words, lines, seen, repeated = WORD.findall(text or ""), (text or "").split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    inside = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(inside)


def test_counts_match_brute_force(docs_of):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "b ", "\n", " é", "#", "Ñ"]) for _ in range(rng.randint(0, 80))) for _ in range(150)]
    rows = list(enumerate([*texts, None, "", "\n", "\n\n", "x\nx\n\nx", "a b\x00c \x1f", "l\n" * 3000]))
    docs = docs_of(rows).selectExpr("*", "'own' as Kept")
    result = apply_quality_rules(docs, fit([], np.zeros(0)))
    assert result.columns[:2] == ["doc_id", "text"] and "Kept" not in result.columns
    for r in result.collect():
        expected = brute(rows[r.doc_id][1])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
    assert apply_quality_rules(docs_of([]), fit([], np.zeros(0))).count() == 0


def held_out(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text").repartition(8)
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").withColumn("good", (F.col("quality") == 1) & (F.col("toxic") == 0))
    return docs, labels.filter("doc_id % 4 != 0"), labels.filter("doc_id % 4 = 0")


def rates(scored, labels):
    rows = scored.join(labels, "doc_id").groupBy("good").agg(F.avg(F.col("kept").cast("double")).alias("kept")).collect()
    return {r.good: r.kept for r in rows}


def test_rules_tell_good_from_bad_on_held_out_labels(spark, data_dir):
    docs, known, unseen = held_out(spark, data_dir)
    kept = rates(apply_quality_rules(docs, train_quality_model(docs, known)).filter("NOT base_failed"), unseen)
    assert kept[True] > 0.97 and kept[False] < 0.25


def test_weak_labels_train_a_scorer(spark, data_dir):
    docs, known, unseen = held_out(spark, data_dir)
    _, scorer = train_quality_scorer(docs, known.select("doc_id", "good"))
    kept = rates(score_quality(docs, scorer), unseen)
    assert kept[True] > 0.95 and kept[False] < 0.25, kept


def test_heuristics_alone_train_a_scorer_for_garbled_texts(spark, data_dir):
    docs, _, unseen = held_out(spark, data_dir)
    _, scorer = train_quality_scorer(docs)
    kept = rates(score_quality(docs, scorer), unseen.withColumn("good", F.col("quality") == 1))
    assert kept[True] > 0.95 and kept[False] < 0.3, kept


def test_trusted_votes_decide_what_the_others_are_worth():
    """The first labeller is always wrong and the second right, which only the reviewed twentieth tells."""
    patterns = np.array([[GOOD, BAD, BAD], [BAD, GOOD, GOOD], [GOOD, BAD, SILENT], [BAD, GOOD, SILENT]])
    model = estimate_accuracies(patterns, np.array([40.0, 60.0, 900.0, 1000.0]), trusted=2)
    chance = model.posterior(patterns)
    assert (chance[[0, 2]] < 0.05).all() and (chance[[1, 3]] > 0.95).all()


def test_repeated_ids_and_contradicting_reviews(spark, docs_of):
    docs = docs_of([(1, "some words"), (1, "some words"), (1, None), (None, "more"), (2, "")] * 3)
    reviews = spark.createDataFrame([(1, True), (1, False), (2, True), (2, None), (None, False)], "doc_id long, good boolean")
    model, scorer = train_quality_scorer(docs, reviews)
    assert model.votes.shape[1:] == (2, 3) and score_quality(docs, scorer).count() == 15


def test_accuracies_of_simulated_labellers_are_found():
    rng = np.random.default_rng(4)
    bad = rng.random(20000) < 0.3
    right = np.array([0.95, 0.8, 0.7, 0.9])
    said = np.where(rng.random((20000, 4)) < right, bad[:, None], ~bad[:, None]).astype(int)
    votes = np.where(rng.random((20000, 4)) < 0.3, SILENT, np.where(said == 1, BAD, GOOD))
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = estimate_accuracies(patterns, counts.astype(float))
    assert abs(model.good_share - 0.7) < 0.05
    found = model.votes[:, 1, BAD] / (model.votes[:, 1, BAD] + model.votes[:, 1, GOOD])
    assert np.abs(found - right).max() < 0.05


def test_no_labels_and_no_documents(spark, docs_of):
    docs = docs_of([(1, "some words"), (2, None)])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert apply_quality_rules(docs, train_quality_model(docs, labels)).count() == 2
    assert score_quality(docs, train_quality_scorer(docs)[1]).count() == 2
    assert score_quality(docs_of([]), train_quality_scorer(docs_of([]))[1]).count() == 0
