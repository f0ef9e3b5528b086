"""Removed repeats against a plain count of all windows; suffix arrays against sorting."""

import random
from collections import Counter

import numpy as np
import pytest

from cartonwise.llm import repeats
from cartonwise.llm.repeats import common_prefixes, remove_repeats, suffix_array


def test_suffix_arrays_and_prefixes_match_sorting():
    rng = random.Random(1)
    for letters, n in ((b"ab", 300), (b"\0a", 200), (b"a", 90), (b"abcdefgh", 400)):
        data = bytes(rng.choice(letters) for _ in range(n)) * 2
        order = suffix_array(np.frombuffer(data, dtype=np.uint8))
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        lengths = common_prefixes(np.frombuffer(data, dtype=np.uint8), order, 40, lane=50)
        for a, b in zip(order, order[1:]):
            same = next((k for k in range(40) if data[a + k : a + k + 1] != data[b + k : b + k + 1] or b + k >= len(data)), 40)
            assert lengths[b] == same


def brute(texts, length):
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t) + 1, dtype=bool)
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = True
        gone = gone[: len(t)]
        starts = int(np.sum(gone & ~np.append(False, gone[:-1])))
        yield int(gone.sum()), starts, bytes(np.frombuffer(t, dtype=np.uint8)[~gone])


@pytest.mark.parametrize("shard", [1500, 5])
def test_removal_matches_all_windows(spark, docs_of, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD_SEGMENTS", shard)
    rng = random.Random(shard)
    some = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passage, base = some(450), some(1500)
    texts = [some(rng.randint(0, 300)) + passage[: rng.randint(380, 450)] + some(rng.randint(0, 300)) for _ in range(30)]
    for _ in range(12):  # copies with a letter changed, cut or doubled
        at = rng.randrange(1500)
        texts.append(base[:at] + rng.choice(["", "x", base[at] * 2]) + base[at + 1 :])
    texts += [base, base, "z" * 900, "yx" * 400, some(200) * 3, None, "", some(399), "q" * 400, "w" * 401]
    docs = docs_of(list(enumerate(texts))).selectExpr("*", "1 as KEPT", "2 as text_2")
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    expected = dict(enumerate(brute([(t or "").encode() for t in texts], 400)))
    assert {i: x for i, x in got.items() if x != expected[i]} == {}


def test_empty_table(docs_of):
    assert remove_repeats(docs_of([])).count() == 0
