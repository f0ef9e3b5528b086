"""Contamination against a brute-force search for item windows."""

import random
import re

import pytest

from cartonwise.llm import decontaminate
from cartonwise.llm.decontaminate import find_contamination, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text, items, window):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        parts = [w[i : i + window] for i in range(len(w) - window + 1)] if len(w) >= window else [w] if w else []
        for part in parts:
            for i in range(len(own) - len(part) + 1):
                if own[i : i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(str(name))
    return len(own), len(hit), sorted(found)


def made_up(seed, n_docs=60, letters="abcÄ"):
    rng = random.Random(seed)
    items = [(i, " ".join(rng.choice(letters) for _ in range(rng.randint(0, 12)))) for i in range(12)]
    docs = [(i, ", ".join(rng.choice(letters.upper()) for _ in range(rng.randint(0, 40)))) for i in range(n_docs)]
    docs += [(100, None), (101, ""), (102, "--- !!"), (103, items[3][1] + "\n" + items[4][1]), (103, "x")]
    return docs, items + [(50, None), (51, "..."), (3, items[3][1])]


@pytest.mark.parametrize("block_chars", [2_000_000, 60])
def test_spans_match_brute_force(spark, docs_of, monkeypatch, block_chars):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block_chars)
    docs, items = made_up(block_chars)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = docs_of(docs).selectExpr("*", "'own' as N_WORDS")
    got = find_contamination(table, benchmark, min_words=5).collect()
    expected = sorted((i, *brute(t, items, 5)) for i, t in docs)
    assert sorted((r.doc_id, r.n_words, sum(s["end"] - s["first"] for s in r.hit_spans), r.hit_items) for r in got) == expected


def test_removal_cuts_passages_and_drops_covered_documents(spark, docs_of):
    item = "the quick brown fox jumps over the lazy dog again"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = "nothing of that kind is said here, or anywhere else in this längere text"
    docs = docs_of([(1, clean), (2, item), (3, f"{clean}. {item.upper()}! {clean}"), (4, None)])
    kept = {r.doc_id: r.text for r in remove_contamination(docs, benchmark).collect()}
    assert kept == {1: clean, 3: f"{clean}. ! {clean}", 4: None}


def test_empty_tables(spark, docs_of):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs_of([]), benchmark).count() == 0
    assert find_contamination(docs_of([(1, "a b")]), benchmark).first().hit_spans == []
