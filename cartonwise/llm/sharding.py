"""Sharding: a corpus is split into shards of nearly equal bytes that keep most rows when shards are added.

Every row hashes into one of thousands of virtual slots, which never change. A small table, kept in
versions, says which shard holds each slot. When the corpus or the number of shards changes, only that
table is edited: shards above their fair share give up whole slots, and the emptiest shards take them.

Only the table of slots is ever gathered in one place; texts are read where they lie. Everything is a
built-in SQL function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartonwise.checkpoints import materialize
from cartonwise.llm.arrays import column, without
from cartonwise.plans.sinks import read_snapshot, write_snapshot

SLOTS = 4096


def text_size(text: Column, overhead: int = 16) -> Column:
    """UTF-8 bytes of a text (null: none) plus what a record takes besides."""
    return F.coalesce(F.octet_length(text.cast("string")), F.lit(0)).cast("long") + overhead


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; a null key has one too."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def edit_slot_map(slots: DataFrame, shards: int) -> DataFrame:
    """Place ``slots`` (slot, size, shard or null) on ``shards`` shards and return them with their new shard.

    A slot stays where it is unless its shard is gone or above its fair share. The others go one by one,
    largest first, to the emptiest of the shards below their fair share that gave up none. So an added
    shard is the only one that takes any if the bytes were dealt evenly before.
    """
    fair = F.floor(F.sum("size").over(Window.partitionBy()) / shards)
    # Over a few thousand rows whatever the corpus holds.
    kept = Window.partitionBy("shard").orderBy(F.desc("size"), "slot")
    placed = slots.withColumn("_fair", fair).withColumn("_upto", F.sum("size").over(kept))
    # The slot on the border stays if more than half of it lies within the fair share.
    held = (F.col("shard") < shards) & (2 * F.col("_upto") - F.col("size") <= 2 * F.col("_fair"))
    placed = placed.withColumn("_to", F.when(held, F.col("shard")))

    loads = placed.filter(F.col("shard") < shards).groupBy("shard").agg(
        F.sum(F.when(F.col("_to").isNotNull(), F.col("size")).otherwise(0)).alias("_load"),
        ((F.count("_to") == F.count("shard")) & (F.sum("size") < F.first("_fair"))).alias("_open"))
    every = slots.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard")).join(loads, "shard", "left")
    load = F.struct(F.coalesce("_load", F.lit(0)).cast("long").alias("load"), "shard")
    empty_first = every.agg(F.collect_list(F.when(F.coalesce("_open", F.lit(True)), load)).alias("_some"), F.collect_list(load).alias("_all"))
    empty_first = empty_first.select(F.sort_array(F.when(F.size("_some") > 0, F.col("_some")).otherwise(F.col("_all"))).alias("shards"))
    moving = placed.filter("_to IS NULL").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("size")).alias("size"), "slot"))).alias("moving"))

    def deal(state: Column, slot: Column) -> Column:
        """The emptiest shard stands first; it takes the slot and goes back into the order."""
        first = state["shards"][0]
        heavier = F.struct((first["load"] - slot["size"]).alias("load"), first["shard"].alias("shard"))
        return F.struct(
            F.sort_array(F.concat(F.slice(state["shards"], 2, shards), F.array(heavier))).alias("shards"),
            F.concat(state["taken"], F.array(first["shard"])).alias("taken"),
        )

    start = F.struct("shards", F.array().cast("array<int>").alias("taken"))
    dealt = moving.crossJoin(empty_first).select(  # one row each
        F.inline(F.arrays_zip(F.col("moving.slot").alias("slot"), F.aggregate("moving", start, deal)["taken"].alias("_taken"))))
    return placed.join(dealt, "slot", "left").select("slot", "size", F.coalesce("_to", "_taken").alias("shard"))


def shard_rows(docs: DataFrame, map_folder: str, shards: int, key_col: str = "doc_id", size: Column | None = None,
               slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``virtual_slot`` and ``shard`` (from 0), under the newest slot map of ``map_folder``.

    The map is made by the first call and edited by later ones, each as a new version; ``slots`` must stay
    the same. ``size`` gives a row's bytes, by default those of ``text``. Rows with equal keys share a shard. A null key has a slot like any other, a null text counts
    as empty, repeated rows are all kept, and an input column with the name of a new one is replaced.
    """
    spark, size = docs.sparkSession, text_size(F.col("text")) if size is None else size
    placed = docs.select(*(column(c) for c in without(docs, ["virtual_slot", "shard"])), slot_of(column(key_col), slots).alias("virtual_slot"))
    sizes = placed.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum(size).alias("size"))
    every = spark.range(slots).select(F.col("id").cast("int").alias("slot"))
    now = every.join(sizes, "slot", "left").select("slot", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    before = read_snapshot(spark, map_folder)
    known = now.withColumn("shard", F.lit(None).cast("int")) if before is None else now.join(before.select("slot", "shard"), "slot", "left")
    slot_map = write_snapshot(edit_slot_map(known, shards).coalesce(1), map_folder)
    # The map has one row per slot, so every task can hold it.
    held = F.broadcast(slot_map.select(F.col("slot").alias("virtual_slot"), "shard"))
    return placed.join(held, "virtual_slot").select(*(column(c) for c in placed.columns), "shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=<n>`` per shard; a large shard is written by several tasks."""
    sharded.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)


def number_rows(sharded: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Adds ``place``: the row's number in its shard, gapless from 0, by virtual slot and then key.

    Rows are numbered within their slot, and slots by running counts, so no task holds a shard. ``sharded``
    is written once, because the counts and the numbers must see the same rows.
    """
    rows = materialize(sharded)
    ahead = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "virtual_slot").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select("virtual_slot", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(column(key_col))) - 1
    return rows.withColumn("_within", within).join(F.broadcast(offsets), "virtual_slot").select(
        *(column(c) for c in rows.columns), (F.col("_offset") + F.col("_within")).cast("long").alias("place"))
