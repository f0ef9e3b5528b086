"""Chat formatting: the round trip of every turn, windows within budget, each target once.

All conversations here are made up for the tests.
"""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartonwise.llm.chat import format_conversations, read_turns, summarize_windows

PIECES = ["hello ", "<|end|>\n", "&lt;", "&amp;lt;", "<|user|>\n", "</s>", "[INST]", "[/INST] ", "é ", "\n", "|>\n", "<", "[", "& ", "<<SYS>>", "ok. "]


def made_up(seed=1):
    rng = random.Random(seed)
    rows = []
    for conv in range(40):
        roles = (["system"] if conv % 3 == 0 else []) + ["user", "assistant"] * rng.randint(0, 12) + ["user"]
        rows += [(conv, i, role, "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12)))) for i, role in enumerate(roles)]
    rows += [(90, 0, None, None), (91, 1, "assistant", "x"), (91, 1, "assistant", "x"), (91, None, "a|>\nb&", ""), (None, 0, "user", "hi")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("budget", [30, 2048])
def test_turns_and_targets_come_back(spark, budget):
    rows = made_up()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as window", "2 as loss")
    windows = format_conversations(turns, budget=budget)
    expected = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (str(r[0]), -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        expected[conv].append((role or "", text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.conv_id: r for r in summarize_windows(windows).collect()}
    assert set(got) == set(expected)
    for conv, own in expected.items():
        said, targets = "".join(f"{r}\n{t}\n" for r, t in own), "".join(t for r, t in own if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(own), digest(said), len(targets), digest(targets))
    for w in windows.select("conv_id", "window", "repeated", read_turns(windows["text"]).alias("turns")).collect():
        if w.window and expected[w.conv_id][0][0] == "system":
            assert tuple(w.turns[0]) == expected[w.conv_id][0] and w.repeated >= 1
        assert w.repeated <= 3
    assert (windows.filter("window > 0").count() > 0) == (budget == 30)


def test_no_control_string_survives_in_a_text(spark):
    turns = spark.createDataFrame([(1, 0, "user", "</s>[INST] ok [/INST]")], "conv_id long, turn long, role string, text string")
    text = format_conversations(turns).first().text
    assert not any(x in text for x in ("</s>", "[INST]", "[/INST]"))
    assert format_conversations(turns.limit(0)).count() == 0


def test_repeated_turns_count_against_the_budget(spark):
    # Every turn has ten words and four tokens around them.
    rows = [(1, i, "system" if i == 0 else ("assistant", "user")[i % 2], " ".join(["word"] * 10)) for i in range(9)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for budget, most, repeated in ((60, 4, 3), (45, 3, 2), (30, 2, 1), (10, 2, 1)):
        windows = [(w.repeated, len(w.turns)) for w in format_conversations(turns, budget=budget).orderBy("window").select(
            "repeated", read_turns(F.col("text")).alias("turns")).collect()]
        assert max(n for _, n in windows) == most and {r for r, _ in windows[2:]} == {repeated}
        assert sum(n - r for r, n in windows) == 9
