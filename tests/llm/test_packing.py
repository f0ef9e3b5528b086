"""Packing: cuts against a plain search, and the round trip of every id."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from cartonwise.llm.packing import _encoder, choose_cuts, pack_documents, token_ids


def test_cuts_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(60):
        cuts = np.cumsum([rng.randint(1, 6) for _ in range(14)])
        extra = np.array([rng.choice([0, 2, 5]) for _ in cuts])
        best = {0: 0}
        for end, penalty in zip(cuts.tolist(), extra.tolist()):
            best[end] = min(c + 10 - (end - at) + penalty for at, c in best.items() if end - at <= 10)
        chosen = choose_cuts(cuts, extra, 10)
        price = dict(zip(cuts.tolist(), extra.tolist()))
        assert sum(10 - (b - a) + price[b] for a, b in zip([0, *chosen], chosen)) == best[int(cuts[-1])]


@pytest.mark.parametrize("stretch", [1 << 19, 3000])
def test_every_id_lies_in_one_piece(spark, docs_of, data_dir, stretch):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    documents += [(-1, None), (-2, ""), (-3, "x" * 5000), (-4, "<|endoftext|>  a \n\n b   "), (-5, "One. <|endoftext|><|endoftext|>Two <|endoftext|")]
    encoder = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = pack_documents(docs_of(documents).coalesce(2), f"{folder}/byte_bpe_50k.tiktoken", stretch_tokens=stretch).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in documents:
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist() and own[0].doc_tokens == len(ids)
    padding = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        size = sum(p.length for p in own)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist() and size <= 1024
        padding += 0 if size & (size - 1) == 0 else 1024 - size
    assert padding < 0.01 * sum(p.length for p in pieces)


def test_very_long_white_space_has_the_tokenizers_ids():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    expected = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        encoder, _ = _encoder(file.read())
    gap = " " * 150_000
    texts = [" " * 2_000_000, f"a{gap}b", f"{gap}\n", f"a.{gap}\n1{gap}", f"{gap}<|endoftext|>{gap}\u00a0x", f"\n{gap}\x1c{gap}"]
    for text in texts:
        assert token_ids(encoder, text) == expected.encode(text, add_special_tokens=False).ids


def test_empty_table(docs_of):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    assert pack_documents(docs_of([]), f"{folder}/byte_bpe_50k.tiktoken").count() == 0
