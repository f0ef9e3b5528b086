"""Groups of near-duplicates against all pairs compared on one machine."""

import random

import pytest

import corpus_pipeline


def shingle_set(text):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def brute(docs):
    sets = {i: shingle_set(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def made_up(seed):
    """Families of copies with a few words changed, a passage shared by unrelated texts, odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    docs = []
    for _ in range(4):
        base = [word() for _ in range(120)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 4, 8])):
                copy[rng.randrange(120)] = word()
            docs.append(" ".join(copy))
    passage = " ".join(word() for _ in range(30))
    docs += [passage + " " + " ".join(word() for _ in range(60)) for _ in range(40)]
    docs += [None, "", "  ", None, "one", "ONE", "one two", "a b c d e", "a  b\nc d E"]
    rng.shuffle(docs)
    return list(enumerate(docs))


def test_the_pipeline_drops_copies_from_four_fifths_on(spark, docs_of):
    words = [f"w{i}" for i in range(104)]
    changed = lambda n: " ".join(words[:-n] + [f"x{i}" for i in range(n)])
    # Of 100 shingles each, 90 are shared by the first two texts (0.82 of the union), 86 by the first and third (0.75).
    docs = docs_of([(1, " ".join(words)), (2, changed(10)), (3, " ".join(["y"] * 5 + words[5:-9] + ["z"] * 9))])
    assert sorted(r.doc_id for r in corpus_pipeline.near_copies(spark, docs, "").collect()) == [1, 3]
