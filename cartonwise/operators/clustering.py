"""Density clustering of each SKU's parcel boxes (grid DBSCAN), as an alternative to the fixed grid.

Exact DBSCAN compares every pair of points in a group, and a SKU holding a third of all parcels
would put that whole group in one task. This is the grid form of DBSCAN: points are snapped to
cells of side ``eps``; a cell is *core* when its cell and the 26 neighbouring cells together hold
at least ``min_points`` parcels; adjacent core cells form a cluster (connected components by
label propagation over the cell table); non-core cells next to a core cell join its cluster and
the rest is noise. Every step works on per-cell counts, which combine map-side, so the cost grows
with the number of occupied cells, not with the parcels of the hottest SKU.

The modal box is the cluster holding the most parcels: its largest dims and mean weight.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartonwise.checkpoints import materialize
from cartonwise.functions.rounding import round_half_even
from cartonwise.operators.components import connected_components

GROUP = ["sku", "uom"]
_OFFSETS = [list(o) for o in itertools.product((-1, 0, 1), repeat=3)]


def _cells(repaired: DataFrame, eps: float) -> DataFrame:
    return repaired.select(
        *GROUP,
        *[F.floor(F.col(d) / F.lit(eps)).cast("long").alias(f"c{i}") for i, d in enumerate(("height", "length", "width"))],
        "height", "length", "width", "weight",
    )


def _neighbours(cells: DataFrame, value_cols: list[str]) -> DataFrame:
    """Each cell's rows copied to its 27 neighbour positions (n{i} = neighbour cell)."""
    offsets = F.array(*[F.array(*[F.lit(v) for v in o]) for o in _OFFSETS])
    return cells.select(*GROUP, "c0", "c1", "c2", *value_cols, F.explode(offsets).alias("_o")).select(
        *GROUP, "c0", "c1", "c2", *value_cols,
        *[(F.col(f"c{i}") + F.col("_o")[i]).alias(f"n{i}") for i in range(3)],
    )


def box_clusters(repaired: DataFrame, eps: float = 1.0, min_points: int = 3) -> DataFrame:
    """Cluster label per occupied cell: (sku, uom, c0, c1, c2, cells_n, cluster) with NULL for noise."""
    points = _cells(repaired, eps)
    cells = materialize(points.groupBy(*GROUP, "c0", "c1", "c2").agg(F.count(F.lit(1)).alias("cell_n")))
    spread = _neighbours(cells, ["cell_n"])
    density = spread.groupBy(*GROUP, F.col("n0").alias("c0"), F.col("n1").alias("c1"), F.col("n2").alias("c2")).agg(
        F.sum("cell_n").alias("_density")
    )
    cells = cells.join(density, [*GROUP, "c0", "c1", "c2"], "left").withColumn(
        "core", F.col("_density") >= F.lit(min_points)
    ).drop("_density")
    core = materialize(cells.filter("core").select(*GROUP, "c0", "c1", "c2"))
    node = lambda prefix: F.struct(*GROUP, F.concat_ws("_", *(f"{prefix}{i}" for i in range(3))).alias("label"))
    near = _neighbours(core, []).join(core.select(*GROUP, *(F.col(f"c{i}").alias(f"n{i}") for i in range(3))), [*GROUP, "n0", "n1", "n2"])
    found = connected_components(near.select(node("c").alias("src"), node("n").alias("dst"))).select(
        F.col("node").alias("_node"), F.col("component.label").alias("_label"))
    # A core cell without a neighbouring core cell is a cluster of its own.
    labels = core.withColumn("_own", node("c")).join(found, F.col("_own") == F.col("_node"), "left").select(
        *GROUP, "c0", "c1", "c2", F.coalesce("_label", "_own.label").alias("label"))
    # Border cells: non-core cells take the smallest label of an adjacent core cell.
    border = _neighbours(labels, ["label"]).groupBy(
        *GROUP, F.col("n0").alias("c0"), F.col("n1").alias("c1"), F.col("n2").alias("c2")
    ).agg(F.min("label").alias("_border"))
    return (
        cells.join(labels, [*GROUP, "c0", "c1", "c2"], "left")
        .join(border, [*GROUP, "c0", "c1", "c2"], "left")
        .select(*GROUP, "c0", "c1", "c2", "cell_n", F.coalesce("label", "_border").alias("cluster"))
    )


def box_cluster_prediction(repaired: DataFrame, eps: float = 1.0, min_points: int = 3) -> DataFrame:
    """Per (sku, uom), the densest cluster's box: largest dims, mean weight, parcel count.

    A group with no cluster (too few parcels) falls back to all its parcels as one cluster.
    """
    labels = box_clusters(repaired, eps, min_points)
    points = _cells(repaired, eps).join(labels.select(*GROUP, "c0", "c1", "c2", "cluster"), [*GROUP, "c0", "c1", "c2"])
    points = points.withColumn("cluster", F.coalesce("cluster", F.lit("noise")))
    stats = points.groupBy(*GROUP, "cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("height").alias("height"),
        F.max("length").alias("length"),
        F.max("width").alias("width"),
        F.avg("weight").alias("weight"),
    )
    rank = Window.partitionBy(*GROUP).orderBy(
        (F.col("cluster") == "noise").asc(), F.col("n").desc(), F.col("cluster").asc()
    )
    top = stats.withColumn("_rn", F.row_number().over(rank)).filter("_rn = 1")
    return top.select(
        *GROUP,
        "cluster",
        "n",
        round_half_even(F.col("weight"), 2).alias("weight"),
        round_half_even(F.col("height"), 0).alias("height"),
        round_half_even(F.col("length"), 0).alias("length"),
        round_half_even(F.col("width"), 0).alias("width"),
    )
