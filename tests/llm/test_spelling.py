"""Spelling variants against a brute-force search; the words are made up for the test."""

import random
from collections import Counter

import pytest

from cartonwise.llm import spelling
from cartonwise.llm.spelling import single_edits, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int], ratio: int = 5) -> set[tuple]:
    near = {w: sorted((x for x in counts if one_edit(w, x)), key=lambda x: (-counts[x], x)) for w in counts}
    form = {w: x[0] if x and counts[x[0]] >= ratio * counts[w] else None for w, x in near.items()}
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), form[w] and counts[form[w]]))
    return rows


def test_single_edits_of_words_with_repeated_letters():
    words = ["aaaaaa", "aaaaaaa", "aaaaab", "baaaaa", "aabaaa", "aaaaaaaa", "abaaaa", "éaaaaa"]
    got = single_edits(words, words)
    assert [[bool(x) for x in r] for r in got] == [[one_edit(a, b) for b in words] for a in words]


@pytest.mark.parametrize("block", [512, 7])
def test_variants_equal_brute_force(spark, docs_of, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)  # 7: every group has several blocks
    rng = random.Random(3)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(5, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=400)) for _ in range(30)]
    counts = Counter(w for t in texts for w in t.split() if len(w) >= 6)
    got = spelling_variants(docs_of(list(enumerate(texts))))
    assert {tuple(r) for r in got.collect()} == expected({w: n for w, n in counts.items() if n >= 5})


def test_odd_rows_and_letters(spark):
    texts = [None, "", "Straße×STRASSE straßen", "naïve-naïves 12naïve3", "Ünlike ünlike", "ÄBCDEF"] + ["strasse"] * 30
    docs = spark.createDataFrame([(1, "x", t) for t in texts], "n long, word string, text string")
    got = {r.word: (r.n, r.form) for r in spelling_variants(docs, min_count=1).collect()}
    assert got == {"straße×strasse": (1, None), "straßen": (1, None), "naïves": (1, None), "Ünlike": (1, None),
                   "ünlike": (1, None), "Äbcdef": (1, None), "strasse": (30, None)}
    assert spelling_variants(docs.limit(0)).count() == 0
