"""Named queries over a folder of text tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartonwise.checkpoints import checkpoint_root, materialize
from cartonwise.llm.decontaminate import find_contamination
from cartonwise.llm.html_text import extract_pages
from cartonwise.llm.language_model import score_documents
from cartonwise.llm.line_dedup import remove_repeated_chunks
from cartonwise.llm.packing import pack_documents
from cartonwise.llm.quality_rules import apply_quality_rules, train_quality_model
from cartonwise.llm.repeats import remove_repeats
from cartonwise.llm.sharding import number_rows, shard_rows, text_size
from cartonwise.llm.weak_labels import score_quality, train_quality_scorer


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and length counts of every document, and whether the quality rules keep it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read(spark, folder, "labels"))
    return apply_quality_rules(docs, model).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document shares with benchmark items in passages of ten words or more."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"]).alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document has."""
    return remove_repeated_chunks(read(spark, folder, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents, packed in order into sequences of at most 1024 tokens."""
    pieces = pack_documents(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of being good for every document, learned from heuristics and reviewed labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    reviews = read(spark, folder, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return score_quality(docs, train_quality_scorer(docs, reviews)[1]).drop("text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document; the model learns from those whose id hashes to 0, 2, 3 or 4."""
    train = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) != 1
    scores = score_documents(read(spark, folder, "documents"), train)
    return scores.withColumn("held_out", ~F.col("trained")).drop("trained")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 400-byte passages that stand anywhere else too."""
    found = remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page, laid out as a reader sees it."""
    return extract_pages(read(spark, folder, "pages"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 40 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, folder, "documents").select("doc_id", text_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"))
    slot_maps = f"{checkpoint_root(spark)}/slot_maps/{uuid.uuid4().hex}"
    placed = number_rows(shard_rows(materialize(rows), slot_maps, 40, size=F.col("size")))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
