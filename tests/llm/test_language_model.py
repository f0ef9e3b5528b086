"""The language model: exact base scores, chances that sum to one, and better held-out scores."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartonwise.llm.language_model import (
    CHAINS, PAIR_DISCOUNT, _Block, _blocks, corpus_chances, log_chances, pack, pair_chances, score_documents, seat, unpack,
)


def words(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").split() + ["</end>"]


def test_scores_of_real_texts(spark, data_dir, docs_of):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()]
    rows = [(i, t.replace("\xa0", " ") if t else t) for i, t in rows] + [(-1, None), (-2, ""), (-3, "unseen-word-here"), (None, "x")]
    train = F.col("doc_id") % 5 != 1
    got = {r.doc_id: r for r in score_documents(docs_of(rows).repartition(3), train).collect()}
    counts = Counter(w for i, t in rows if i is not None and math.fmod(i, 5) != 1 for w in words(t))
    total = sum(counts.values())
    for i, text in rows:
        own = words(text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base, abs=1e-6) and r.score < 0
    unseen = [r for r in got.values() if not r.trained]
    assert sum(r.score for r in unseen) > 0.97 * sum(r.base_score for r in unseen)


def test_chances_in_a_document_sum_to_one():
    parent = np.array([0.5, 0.2, 0.2, 0.1])
    before = [0, 0, 1, 0, 2, 2]
    chances = [10 ** log_chances(np.array([7]), np.array([*before, w]), parent[[*before, w]])[-1] for w in range(4)]
    assert sum(chances) == pytest.approx(1)


def test_chances_in_the_corpus_sum_to_one():
    customers = np.array([5, 1, 3, 0])  # the last one stands for the unknown word
    assert corpus_chances(customers, 9, 3).sum() == pytest.approx(1)


def test_tables_lie_between_one_and_the_customers():
    customers = np.repeat([0, 1, 2, 40, 100_000], 1000)
    keys = np.arange(5000, dtype=np.uint64)
    few, many = (seat(customers, np.full(5000, pull), keys).reshape(5, -1) for pull in (0.01, 50.0))
    assert (few[0] == 0).all() and (few[1] == 1).all() and (few >= np.minimum(customers, 1).reshape(5, -1)).all()
    assert (many <= customers.reshape(5, -1)).all() and (many.mean(axis=1)[2:] > few.mean(axis=1)[2:]).all()


def test_tables_follow_the_seating_process():
    """The mean number of tables against customers who sit down one by one."""
    rng, pull, n, runs = np.random.default_rng(3), 2.0, 60, 20_000
    tables = np.ones(runs)
    for seated in range(1, n):
        tables += rng.random(runs) < pull / (pull + seated - PAIR_DISCOUNT * tables)
    got = seat(np.full(runs, n), np.full(runs, pull), np.arange(runs, dtype=np.uint64))
    assert got.mean() == pytest.approx(tables.mean(), rel=0.03)


def test_packed_numbers_come_back():
    for values in ([], [0], [-1, 2**62, 5, -(2**63)]):
        assert unpack(pack(np.array(values, dtype=np.int64))).tolist() == values


def test_scores_do_not_depend_on_partitions(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    one, many = ({r.doc_id: r for r in score_documents(docs.repartition(n), F.col("doc_id") % 5 != 1).collect()} for n in (1, 7))
    assert one.keys() == many.keys()
    assert all(one[i].score == pytest.approx(many[i].score, abs=1e-6) and one[i].n_known == many[i].n_known for i in one)


def test_nothing_to_train_on(docs_of):
    assert score_documents(docs_of([]), F.lit(True)).count() == 0
    assert score_documents(docs_of([(1, "a b")]), F.lit(False)).first().n_known == 0


def test_chances_after_a_word_sum_to_one():
    counts, tables = np.array([3, 0, 1, 0]), np.array([2, 0, 1, 0])
    assert pair_chances(counts, tables, 4, 3, np.array([0.5, 0.2, 0.2, 0.1])).sum() == pytest.approx(1)


def test_the_order_of_words_counts(docs_of):
    text = " ".join(f"w{i}" for i in range(40))
    mixed = " ".join(f"w{i * 7 % 40}" for i in range(40))
    rows = [(i, text) for i in range(60)] + [(100, text), (101, mixed)]
    got = {r.doc_id: r for r in score_documents(docs_of(rows).repartition(3), F.col("doc_id") < 100).collect()}
    assert got[100].base_score == pytest.approx(got[101].base_score) and got[100].score > 0.7 * got[101].score


def test_a_sweep_seats_only_the_pairs_that_the_block_reports(docs_of):
    row = _blocks(docs_of([(1, "a b a c b a"), (2, "c c b")]), "doc_id", "text", F.lit(True)).first().asDict()
    block = _Block({k: bytes(v) if isinstance(v, bytearray) else v for k, v in row.items()})
    n = len(block.keys)
    found = np.array([np.full(n, 40), np.full(n, 30), np.arange(n) % 2])
    block.learn_counts([{"data": pack(found[:, block.order].ravel())}])
    known, everyone = block.restaurants(None), [200] * CHAINS
    everything, own = block.seated(known, everyone, 4, 0), block.seated(known, everyone, 4, 0, block.mine)
    assert 0 < len(block.mine) < len(everything[0])
    assert all(np.array_equal(a[block.mine], b) for a, b in zip(everything, own))
    reported = np.isin(np.arange(len(block.word)), block.mine)
    expected = [np.bincount(at, t * reported, len(block.words)) for at in (block.word, block.context) for t in everything]
    assert np.array_equal(block.tables(own), np.array(expected)[:, block.common])
