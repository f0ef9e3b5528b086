"""Hard negatives: for anchors and their nearest rows of the same label, close rows of other labels.

Fagin's threshold algorithm finds the highest inner products without scoring all rows. A block of rows is
sorted once along every dimension. An anchor reads these lists from the end that its own sign favours, and
every row met is scored exactly. What the next entries of all lists would score together is the threshold:
no row that was not met can exceed it. The search ends once the threshold is strictly below the last place
of every result wanted, so that ties are all met.

Rows and anchors are dealt in blocks of bounded size, each pair of blocks is one piece of work, and the best
of each piece are merged. Scores are integers, so results do not depend on blocks or order.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartonwise.checkpoints import materialize
from cartonwise.llm.arrays import column

BLOCK_ROWS, BLOCK_ANCHORS, LEAST_BLOCKS = 20_000, 2_000, 12
FIRST_DEPTH = 16
#: Whole numbers up to here are exact in floating point, and so are their sums.
EXACT = 1 << 53


class SortedLists:
    """The rows of one block, sorted along every dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(vectors, self.order.T, axis=0).T.copy()
        self.largest = float(np.abs(vectors).max(initial=0))

    def search(self, anchor: np.ndarray, done: Callable[[np.ndarray, np.ndarray, float], bool]) -> None:
        """Read ever deeper until ``done(rows, scores, threshold)`` says that no other row can matter."""
        n = len(self.vectors)
        if n == 0:
            return
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        exact = self.largest * np.abs(anchor).sum() < EXACT
        met, rows, scores = np.zeros(n, bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, read = min(FIRST_DEPTH, n), 0
        while True:
            new = np.zeros(n, bool)
            new[self.order[up, n - depth : n - read]] = True
            new[self.order[down, read:depth]] = True
            fresh = np.flatnonzero(new & ~met) if depth < n else np.flatnonzero(~met)
            met |= new
            vectors = self.vectors[fresh]
            score = vectors @ anchor if exact else vectors.astype(np.int64) @ anchor.astype(np.int64)
            rows, scores = np.r_[rows, fresh], np.r_[scores, score.astype(np.int64)]
            ahead = anchor[up] @ self.values[up, n - depth] + anchor[down] @ self.values[down, depth - 1]
            if done(rows, scores, -math.inf if depth == n else float(ahead)) or depth == n:
                return
            depth, read = min(2 * depth, n), depth


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, -k)[-k]
        some = np.flatnonzero(scores >= least)
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _dense(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector; a shorter one is padded with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _piece(table: pa.Table) -> tuple[pa.Table, pa.Table, SortedLists, np.ndarray]:
    """A piece's anchors and rows, the rows' sorted lists, and the anchors' vectors."""
    wants = table.column("anchor").combine_chunks()
    anchors, rows = table.filter(wants), table.filter(pa.compute.invert(wants))
    vectors = [t.column("v").combine_chunks() for t in (anchors, rows)]
    width = max(int(np.diff(v.offsets.to_numpy()).max(initial=0)) for v in vectors)
    return anchors, rows, SortedLists(_dense(vectors[1], width)), _dense(vectors[0], width)


def _positives(k: int) -> Callable[[pa.Table], pa.Table]:
    def find(table: pa.Table) -> pa.Table:
        anchors, rows, lists, vectors = _piece(table)
        row, ids, labels = (rows.column(c).to_numpy() for c in ("row", "id", "label"))
        out = []
        for own, label, vector in zip(anchors.column("row").to_pylist(), anchors.column("label").to_pylist(), vectors):
            def done(at, scores, threshold):
                nonlocal found
                same = (labels[at] == label) & (row[at] != own)
                at, scores = at[same], scores[same]
                top = _best(scores, ids[at], k)
                found = [(own, int(row[at[i]]), int(ids[at[i]]), int(scores[i])) for i in top]
                return len(top) == k and threshold < scores[top[-1]]

            found: list[tuple] = []
            lists.search(vector, done)
            out += found
        return pa.table({n: pa.array([r[i] for r in out], pa.int64()) for i, n in enumerate(("anchor_row", "row", "id", "score"))})

    return find


def _negatives(k: int, low: int, high: int) -> Callable[[pa.Table], pa.Table]:
    def find(table: pa.Table) -> pa.Table:
        anchors, rows, lists, vectors = _piece(table)
        ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        out = []
        for own, label, wanted, vector in zip(*(anchors.column(c).to_pylist() for c in ("row", "label", "positives")), vectors):
            # Scores from low to high percent of a positive's score, in whole numbers.
            windows = {s: (-(-low * s // 100), high * s // 100) for s in wanted}

            def done(at, scores, threshold):
                other = labels[at] != label
                at, scores, over = at[other], scores[other], True
                for positive, (least, most) in windows.items():
                    inside = np.flatnonzero((scores >= least) & (scores <= most))
                    top = inside[_best(scores[inside], ids[at[inside]], k)]
                    found[positive] = [(own, positive, int(ids[at[i]]), int(scores[i])) for i in top]
                    over &= threshold < (scores[top[-1]] if len(top) == k else least)
                return over

            found: dict[int, list[tuple]] = {}
            lists.search(vector, done)
            out += [r for some in found.values() for r in some]
        return pa.table({n: pa.array([r[i] for r in out], pa.int64()) for i, n in enumerate(("anchor_row", "positive_score", "id", "score"))})

    return find


def _pieces(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int):
    """Every block of rows with every block of anchors, each pair a group of bounded size."""
    row_blocks, anchor_blocks = max(LEAST_BLOCKS, math.ceil(n_rows / BLOCK_ROWS)), math.ceil(max(n_anchors, 1) / BLOCK_ANCHORS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    both = rows.withColumns({"anchor": F.lit(False), "_r": block(row_blocks), "_a": every(anchor_blocks)}).unionByName(
        anchors.withColumns({"anchor": F.lit(True), "_a": block(anchor_blocks), "_r": every(row_blocks)}), allowMissingColumns=True)
    return both.repartition(row_blocks * anchor_blocks, "_r", "_a").groupBy("_r", "_a")


def _first(df: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id", *(["row"] if "row" in df.columns else []))
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def quantized(vector: Column, scale: int) -> Column:
    """Whole numbers floor(scale * x); null if the vector or a component is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(sound, F.lit(False)), whole)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the best ``negatives`` rows
    of other labels that score from ``low`` to ``high`` percent of the positive.

    A score is the inner product of two vectors in whole numbers (``scale`` times each component, rounded
    down); higher scores come first, ties by smaller id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score; fewer rows where fewer fit.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part. A shorter
    vector counts as padded with zeros. Repeated rows each count, also as anchors. An empty table gives none.
    """
    whole = rows.select(column(id_col).cast("long").alias("id"), column(label_col).cast("long").alias("label"),
                        quantized(column(vector_col), scale).alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    whole = materialize(whole.filter("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL"))
    # A number for each row, so that repeated ids stay apart; written, so that it never changes.
    whole = materialize(whole.withColumn("row", F.monotonically_increasing_id()))
    n_rows, n_anchors = whole.agg(F.count("*"), F.count_if("is_anchor")).first()
    anchors, rows = whole.filter("is_anchor").drop("is_anchor"), whole.drop("is_anchor")

    near = _pieces(rows, anchors, n_rows, n_anchors).applyInArrow(_positives(positives), "anchor_row long, row long, id long, score long")
    near = materialize(_first(near, ["anchor_row"], positives))
    wanted = near.groupBy(F.col("anchor_row").alias("row")).agg(F.collect_set("score").alias("positives"))
    far = _pieces(rows, anchors.join(wanted, "row"), n_rows, n_anchors).applyInArrow(
        _negatives(negatives, low, high), "anchor_row long, positive_score long, id long, score long")
    far = _first(far, ["anchor_row", "positive_score"], negatives).select(
        "anchor_row", "positive_score", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    pairs = near.select("anchor_row", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(far, ["anchor_row", "positive_score"]).join(anchors.select(F.col("row").alias("anchor_row"), F.col("id").alias("anchor_id")), "anchor_row").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
