"""Chat formatting: conversations as training samples of bounded size, with a loss mask.

A conversation longer than the budget is cut between turns, at the places that prefix sums of the turns'
sizes give. Every later window starts with the system turn and a few earlier turns for context; what is
repeated is masked, so each assistant text is a target exactly once. Built-in SQL functions only.

Format: ``<|role|>``, a line break, the text, ``<|end|>``, a line break. Control strings of this and other
common templates are escaped inside texts, reversibly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonwise.llm.arrays import column

END = "<|end|>\n"


def escape(text: Column) -> Column:
    """No control string is left: neither ``<|``, ``<s>``, ``</s>``, ``<<SYS>>`` nor ``[INST]`` and the like."""
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    text = F.regexp_replace(text, r"<(?=\||/?s>|<SYS>|</SYS>)", "&lt;")
    return F.regexp_replace(text, r"\[(?=/?INST\])", "&lsqb;")


def unescape(text: Column) -> Column:
    for sign, name in (("<", "&lt;"), ("[", "&lsqb;"), ("|", "&vert;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(name), F.lit(sign))
    return text


def count_tokens(text: Column) -> Column:
    """A vocabulary-free size: words, and signs one by one."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                         budget: int = 2048, history: int = 2) -> DataFrame:
    """One row per window: the conversation's id, ``window``, ``repeated``, ``text`` and ``loss``.

    A window has at most ``budget`` tokens, repeated turns included; only one new turn that is too long,
    with the system turn before it, exceeds that. The first ``repeated`` turns stood in an earlier window:
    the system turn, then up to ``history`` others, as many as fit beside the first new turn.
    ``loss`` lists the character ranges (from 0) of the texts of new assistant turns. Turns are ordered
    by number, then role and text, so repeated turns all stay; null texts and roles count as empty.
    """
    role = F.coalesce(column(role_col).cast("string"), F.lit(""))
    text = escape(F.coalesce(column(text_col).cast("string"), F.lit("")))
    head = F.concat(F.lit("<|"), F.replace(F.replace(role, F.lit("&"), F.lit("&amp;")), F.lit("|"), F.lit("&vert;")), F.lit("|>\n"))
    rows = turns.select(column(conv_col).alias("_conv"), F.struct(
        column(turn_col).alias("turn"), role.alias("role"), text.alias("text"), head.alias("head"), (count_tokens(text) + 4).alias("size")).alias("t"))
    whole = rows.groupBy("_conv").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    # Where each window starts (from 0) and how many turns before that it repeats: a fold over the sizes that
    # remembers the tokens of the open window and the sizes of the latest turns, the last one first.
    zero = F.lit(0).cast("long")
    start = F.struct(F.lit(0).alias("at"), zero.alias("held"), F.array().cast("array<long>").alias("recent"),
                     F.array(F.struct(F.lit(0).alias("first"), F.lit(0).alias("back"))).alias("starts"))
    is_system = F.col("turns")[0]["role"] == "system"
    system_size = F.when(is_system, F.col("turns")[0]["size"]).otherwise(0)

    def fitting(recent: Column, room: Column) -> Column:
        def take(state: Column, size: Column) -> Column:
            fits = state["open"] & (state["used"] + size <= room)
            return F.struct(F.when(fits, state["used"] + size).otherwise(state["used"]).alias("used"),
                            F.when(fits, state["n"] + 1).otherwise(state["n"]).alias("n"), fits.alias("open"))

        return F.aggregate(recent, F.struct(zero.alias("used"), F.lit(0).alias("n"), F.lit(True).alias("open")), take)

    def step(state: Column, turn: Column) -> Column:
        full = (state["held"] > 0) & (state["held"] + turn["size"] > budget)
        back = fitting(state["recent"], budget - system_size - turn["size"])
        recent = F.slice(F.concat(F.array(turn["size"].cast("long")), state["recent"]), 1, history)
        return F.struct((state["at"] + 1).alias("at"),
                        (F.when(full, system_size + back["used"]).otherwise(state["held"]) + turn["size"]).cast("long").alias("held"),
                        F.when((state["at"] == 0) & is_system, state["recent"]).otherwise(recent).alias("recent"),
                        F.when(full, F.concat(state["starts"], F.array(F.struct(state["at"].alias("first"), back["n"].alias("back"))))).otherwise(
                            state["starts"]).alias("starts"))

    cut = whole.withColumn("starts", F.aggregate("turns", start, step, lambda s: s["starts"]))
    each = cut.select("_conv", "turns", "starts", F.posexplode("starts").alias("window", "cut")).select(
        "_conv", "turns", "starts", "window", "cut.first", "cut.back")
    after = F.coalesce(F.try_element_at("starts", F.col("window") + 2)["first"], F.size("turns"))
    system = F.when((F.col("first") > 0) & is_system, 1).otherwise(0)
    each = each.withColumns({"after": after, "system": system})
    back = F.col("back")
    new = lambda x: F.struct(x["head"].alias("head"), x["text"].alias("text"), (x["role"] == "assistant").alias("loss"))
    old = lambda x: F.struct(x["head"].alias("head"), x["text"].alias("text"), F.lit(False).alias("loss"))
    parts = F.concat(
        F.transform(F.slice("turns", 1, F.col("system")), old),
        F.transform(F.slice("turns", F.col("first") - back + 1, back), old),
        F.transform(F.slice("turns", F.col("first") + 1, F.col("after") - F.col("first")), new))
    each = each.select("_conv", "window", (F.col("system") + back).alias("repeated"), parts.alias("parts"))
    spans = F.array().cast("array<struct<start:int,end:int>>")

    def place(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["head"])
        end = begin + F.length(part["text"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"), F.when(part["loss"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return each.select(
        F.col("_conv").alias(conv_col), "window", "repeated",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "").alias("text"),
        F.aggregate("parts", F.struct(F.lit(0).alias("at"), spans.alias("spans")), place, lambda s: s["spans"]).alias("loss"))


def read_turns(text: Column) -> Column:
    """The (role, text) pairs of a formatted window."""
    parts = F.split(text, r"<\|end\|>\n", -1)
    turn = lambda p: F.struct(unescape(F.substring_index(F.substr(p, F.lit(3)), "|>\n", 1)).alias("role"),
                              unescape(F.substr(p, F.instr(p, F.lit("|>\n")) + 3)).alias("text"))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def summarize_windows(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per conversation, read back from the formatted windows: turns and loss texts with their digests."""
    turns = F.slice(read_turns(F.col("text")), F.col("repeated") + 1, 1_000_000_000)
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    target = F.array_join(F.transform("loss", lambda s: unescape(F.substr("text", s["start"] + 1, s["end"] - s["start"]))), "")
    read = windows.select(column(conv_col).alias("_conv"), F.struct(
        "window", F.size(turns).alias("n"), said.alias("said"), target.alias("target"), F.length("text").alias("chars")).alias("w"))
    own = read.groupBy("_conv").agg(F.sort_array(F.collect_list("w")).alias("w"))
    total = lambda name: F.aggregate(F.col("w")[name], F.lit(0).cast("long"), lambda a, b: a + b)
    return own.select(
        F.col("_conv").alias(conv_col), total("n").alias("n_turns"), F.sha2(F.array_join(F.col("w")["said"], ""), 256).alias("turns_sha256"),
        F.length(F.array_join(F.col("w")["target"], "")).cast("long").alias("loss_chars"),
        F.sha2(F.array_join(F.col("w")["target"], ""), 256).alias("loss_sha256"), total("chars").alias("formatted_chars"))
