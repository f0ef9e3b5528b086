"""Line deduplication: what is removed stands elsewhere, and copied passages are found."""

import random
import time

from cartonwise.llm.line_dedup import remove_repeated_chunks


def made_up(seed=1):
    rng = random.Random(seed)
    line = lambda: " ".join(rng.choice("abcdefghij") * 3 for _ in range(6))
    passage = [line() for _ in range(12)]
    docs = []
    for i in range(30):
        own = [line() for _ in range(rng.randint(0, 9))]
        docs.append((i, "\n".join(own + (passage if i % 3 == 0 else []) + [line() for _ in range(rng.randint(0, 4))])))
    return docs, passage


def test_a_shared_passage_stays_once(spark, docs_of):
    docs, passage = made_up()
    got = {r.doc_id: r for r in remove_repeated_chunks(docs_of(docs)).collect()}
    assert got[0].text == docs[0][1] and got[0].n_removed == 0
    for i, text in docs:
        lines, left = text.split("\n"), got[i].text.split("\n")
        assert got[i].n_lines == len(lines)
        if i % 3:
            assert got[i].text == text
        elif i:
            assert got[i].n_removed == 12
            assert left == [x for x in lines if x not in passage] or left == [""]


def test_copies_repeats_and_odd_rows(spark, docs_of):
    text = "\n".join(f"line number {i} of this text" for i in range(20))
    rows = [(2, text), (1, text), (3, text + "\n" + text), (4, None), (5, ""), (6, "\n\n\n\n\n"), (7, "\n\n\n\n\n"), (8, "one line"), (9, "one line"), (None, "x\ny")]
    docs = docs_of(rows).selectExpr("doc_id", "text", "7 as N_LINES", "'k' as a", "'s' as start")
    out = remove_repeated_chunks(docs)
    assert out.columns == ["doc_id", "text", "a", "start", "n_lines", "n_removed"]
    got = {r.doc_id: r for r in out.collect()}
    assert got[1].text == text and got[2].text == "" and got[2].n_removed == 20
    assert got[3].n_removed >= 36
    assert {i: got[i].text for i in (4, 5, 6, 7, 8, 9, None)} == {4: None, 5: "", 6: "\n\n\n\n\n", 7: "\n\n\n\n\n", 8: "one line", 9: "one line", None: "x\ny"}
    assert remove_repeated_chunks(docs_of([])).count() == 0


def test_a_repeated_row_keeps_its_lines(spark, docs_of):
    named, unnamed = ("\n".join(f"line {i} of the {kind} text" for i in range(20)) for kind in ("first", "second"))
    rows = remove_repeated_chunks(docs_of([(1, named), (1, named), (None, unnamed), (None, unnamed)])).collect()
    assert sorted((r.text, r.n_removed) for r in rows) == [(named, 0)] * 2 + [(unnamed, 0)] * 2


def test_short_passages_are_found_whole(spark, docs_of):
    """Passages of 50 to 100 words in one to five lines, each copied into other texts at any place."""
    rng = random.Random(7)
    line = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    docs, expected = [], {}
    for number in range(100):
        n_lines, n_words = number % 5 + 1, rng.randint(50, 100)
        passage = [line(n_words // n_lines + (k < n_words % n_lines)) for k in range(n_lines)]
        for copy in range(3):
            before, after = ([line(rng.randint(1, 80)) for _ in range(rng.randint(1, 6))] for _ in range(2))
            docs.append((len(docs), "\n".join(before + passage + after)))
            expected[docs[-1][0]] = "\n".join(before + (passage if copy == 0 else []) + after)
    assert {r.doc_id: r.text for r in remove_repeated_chunks(docs_of(docs)).collect()} == expected


def test_blank_lines_overlaps_and_rows_without_id(spark, docs_of):
    rows = [(1, "Title\n\none\n\ntwo\n\nend"), (2, "Title\n\nother\none\ntwo"), (3, "x\nx\nx\nx\ny"), (None, "p\nq\nr"), (None, "p\nq\ns")]
    got = [(r.doc_id, r.text, r.n_removed) for r in remove_repeated_chunks(docs_of(rows), min_words=2).collect()]
    assert {g[0]: g[1:] for g in got if g[0]} == {1: (rows[0][1], 0), 2: ("Title\n\nother", 2), 3: ("x\nx\ny", 2)}
    assert sorted(g[2] for g in got if g[0] is None) == [0, 2]


def test_short_repeated_lines_are_no_passage(spark, docs_of):
    """Code and answers made up for the test."""
    code = "def f(x) {\n    if (x) {\n        return 1;\n    }\n}\n\ndef g(x) {\n    while (x) {\n        x -= 1;\n    }\n}"
    form = "Do you smoke?\nYes\nNo\n\nDo you drink?\nYes\nNo"
    rows = [(1, code), (2, form), (3, "Other questions\nYes\nNo"), (4, "h() {\n    }\n}")]
    assert {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_chunks(docs_of(rows)).collect()} == {i: (t, 0) for i, t in rows}


def test_time_grows_with_the_lines(spark, docs_of):
    """200,000 lines, each second run of three repeated within the text."""
    words = " ".join(["word"] * 20)
    part = lambda k: "\n".join(f"{k} {i} {words}" for i in range(3))
    text = "\n".join(f"{part(k % 20_000)}\nown {k}" for k in range(50_000))
    begun = time.time()
    row = remove_repeated_chunks(docs_of([(1, text)])).first()
    assert row.n_lines == 200_000 and row.n_removed == 90_000 and time.time() - begun < 60
    assert row.text.count("\n") == 109_999


def test_lines_of_equal_hash_are_told_apart(spark, docs_of):
    """Two lines made up so that Spark's 64-bit hash, with either of two seeds, is the same for both."""
    alike = ["w5UOkNAyabcdefghabcdefghabcdefghs3x<Erd9abcdefghabcdefghabcdefgh", "w5UOkN14abcdefghabcdefghabcdefghs30BE;>xabcdefghabcdefghabcdefgh"]
    texts = [x + " word" * 60 for x in alike]
    docs = docs_of(list(enumerate(texts)))
    assert docs.selectExpr("xxhash64(text)", "xxhash64(1, text)").distinct().count() == 1
    copied = "\n".join(f"line {i} of a copied text with some more words" for i in range(9))
    rows = [(0, f"{texts[0]}\n{copied}"), (1, f"{texts[1]}\n{copied}")]
    got = {r.doc_id: r.text for r in remove_repeated_chunks(docs_of(rows)).collect()}
    assert got == {0: rows[0][1], 1: texts[1]}


def test_runs_are_found_wherever_chunks_are_cut(spark, docs_of):
    """Against a plain search for neighbouring lines that stand at an earlier place, with few different lines."""
    rng = random.Random(3)
    docs = [(i, "\n".join(f"line {rng.randint(0, 60)}" for _ in range(rng.randint(1, 25)))) for i in range(60)]
    first, expected = {}, {}
    for i, text in docs:
        lines, gone = text.split("\n"), set()
        for k, pair in enumerate(zip(lines, lines[1:])):
            doc, at = first.setdefault(pair, (i, k))
            gone |= {x for x in (k, k + 1) if (doc, at) != (i, k) and (doc != i or x > at + 1)}
        expected[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    assert {r.doc_id: r.text for r in remove_repeated_chunks(docs_of(docs), min_words=3).collect()} == expected
