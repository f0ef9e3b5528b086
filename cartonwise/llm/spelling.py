"""Spelling variants: words that differ by one inserted, deleted or replaced letter from a far commoner one.

If two words are one edit apart, their common prefix and their common suffix together reach the longer
length minus one, so one of the two covers half the word. Words are therefore put in groups that share
their first or their last half. Within a group, blocks of words stand as padded matrices of code points,
and each pair of blocks is compared letter by letter for all its words at once. A large group has many
blocks, whose pairs are dealt over the cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonwise.checkpoints import materialize
from cartonwise.llm.arrays import column

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]+"
BLOCK = 512
GROUP_ROWS = 20_000
_FOUND = "word string, n_near long, form_n long, form string"


def runs_of_letters(text: Column) -> Column:
    """All maximal runs of letters of a text, with A-Z in lower case; none for null."""
    return F.regexp_extract_all(F.translate(text.cast("string"), UPPER, LOWER), F.lit(LETTERS), F.lit(0))


def count_words(docs: DataFrame, text_col: str, min_length: int, min_count: int) -> DataFrame:
    """``(word, n)`` for the words of at least ``min_length`` letters that occur ``min_count`` times."""
    long = F.filter(runs_of_letters(column(text_col)), lambda w: F.length(w) >= min_length)
    words = docs.select(F.explode(long).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def _matrix(words: list[str], width: int, right: bool) -> np.ndarray:
    """Code points of the words, one row each, padded on the right or (``right``) on the left."""
    padded = "".join([w.rjust(width, "\0") if right else w.ljust(width, "\0") for w in words])
    return np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the run of equal columns, from the first on, of every row of ``a`` with every row of ``b``."""
    same = np.ones((len(a), len(b)), bool)
    length = np.zeros(same.shape, np.uint16)
    for k in range(a.shape[1]):
        same &= a[:, k, None] == b[None, :, k]
        if not same.any():
            break
        length += same
    return length


def single_edits(a: list[str], b: list[str], shared: tuple[int, bool] | None = None) -> np.ndarray:
    """Which words of ``a`` (rows) and ``b`` (columns) are exactly one edit apart.

    ``shared`` is (half, by suffix): all words share that many letters. Then pairs that share as many
    at the start too are left out of suffix groups, since the prefix group finds them.
    """
    width = max(map(len, (*a, *b)))
    size_a, size_b = (np.array([len(w) for w in x], np.int32) for x in (a, b))
    longer = np.maximum(size_a[:, None], size_b)
    ahead = _common(*(_matrix(x, width, False) for x in (a, b)))
    behind = _common(*(_matrix(x, width, True)[:, ::-1] for x in (a, b)))
    # Padding equals padding, so equal words match over the whole width.
    near = (ahead.astype(np.int32) + behind >= longer - 1) & (np.abs(size_a[:, None] - size_b) <= 1) & (ahead < width)
    return near & (ahead < shared[0]) if shared and shared[1] else near


def _near_words(table: pa.Table) -> pa.Table:
    """For the words of several (group, tile) cells: how many near words each has there, and its commonest."""
    rows = table.to_pandas().sort_values(["half", "by_suffix", "longest", "low", "high", "n", "word"],
                                         ascending=[True, True, True, True, True, False, True], kind="stable")
    cells = rows.groupby(["half", "by_suffix", "longest", "low", "high"], sort=False).indices
    words, counts, blocks = rows["word"].to_numpy(), rows["n"].to_numpy(), rows["block"].to_numpy()
    out: list[tuple] = []
    for (half, by_suffix, longest, low, high), at in cells.items():
        left, right = at[blocks[at] == low], at[blocks[at] == high]
        if not len(left) or not len(right):
            continue
        near = single_edits(list(words[left]), list(words[right]), (len(half), by_suffix))
        # Two words of the shorter length meet in the group of that length.
        size_l, size_r = (np.array([len(w) for w in words[x]]) for x in (left, right))
        near &= np.maximum(size_l[:, None], size_r) == longest
        for own, others, hits in ((left, right, near), (right, left, near.T)) if low != high else ((left, right, near),):
            found = hits.sum(axis=1)
            best = hits.argmax(axis=1)  # columns stand by falling count, then by code points
            out += [(words[own[i]], int(found[i]), int(counts[others[best[i]]]), words[others[best[i]]]) for i in np.flatnonzero(found)]
    names = ("word", "n_near", "form_n", "form")
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.table({n: pa.array([r[i] for r in out], k) for i, (n, k) in enumerate(zip(names, kinds))})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)`` for each word of ``words`` (word, n) that has near words.

    ``form`` is the commonest near word, the first by code points where several are equally common.
    """
    length = F.length("word")

    def cell(longest: Column, by_suffix: bool) -> Column:
        half = F.ceil((longest - 1) / 2).cast("int")
        text = F.right("word", half) if by_suffix else F.left("word", half)
        return F.struct(longest.alias("longest"), F.lit(by_suffix).alias("by_suffix"), text.alias("half"))

    cells = F.array(*(cell(length + more, side) for side in (False, True) for more in (0, 1)))
    spread = words.select("word", "n", F.explode(cells).alias("c")).select("word", "n", "c.*")
    group = ["longest", "by_suffix", "half"]
    sizes = spread.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"), F.max(length == F.col("longest")).alias("_any"))
    blocks = F.ceil(F.col("_size") / BLOCK).cast("int")
    # Sizes come back by a join, not a window, so that no task holds a whole group.
    placed = spread.join(sizes.filter("_any AND _size > 1").withColumn("_blocks", blocks), group)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("word"), F.col("_blocks")).cast("int"))
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select(
        *group, "word", "n", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    tiles = materialize(tiles)
    tasks = max(1, math.ceil(tiles.count() / GROUP_ROWS))
    dealt = tiles.withColumn("_task", F.pmod(F.xxhash64(*group, "low", "high"), F.lit(tasks)))
    found = dealt.groupBy("_task").applyInArrow(_near_words, _FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best")).select(
        "word", "n_near", F.col("_best.word").alias("form"), (-F.col("_best.n")).alias("form_n"))


def follow(links: DataFrame) -> DataFrame:
    """``(word, root)`` for ``links`` (word, form): the last word that its forms lead to.

    The reach of every link doubles each round. Links must not form a ring.
    """
    ends = materialize(links.select("word", F.col("form").alias("root")))
    while True:
        on = ends.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = materialize(ends.join(on, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        ends = further.drop("_moved")
        if further.filter("_moved").isEmpty():
            return ends


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every common word of the corpus with the more common word that it is a variant of.

    Words are runs of letters (A-Z in lower case) of at least ``min_length`` letters and ``min_count``
    occurrences in whole texts. ``form`` is the commonest word one edit away, if it is at least ``ratio``
    times as common, else null; ``root`` is where the forms lead in the end, the word itself without one.
    ``n_near`` counts all words one edit away. Null and empty texts have no words, repeated rows count
    again, an empty table gives no words, and other columns do not matter.
    """
    words = materialize(count_words(docs, text_col, min_length, min_count))
    joined = words.join(near_words(words), "word", "left")
    follows = F.col("form_n") >= ratio * F.col("n")
    forms = materialize(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(follows, F.col("form")).alias("form"),
        F.when(follows, F.col("form_n")).alias("form_n")))
    roots = follow(forms.filter("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
