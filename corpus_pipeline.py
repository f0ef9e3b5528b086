"""The corpus pipeline: from raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where ``folder`` holds the ``labels`` and ``benchmark`` tables,
and works on all that the stage before it kept.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartonwise.checkpoints import checkpoint_root
from cartonwise.llm.arrays import column
from cartonwise.llm.decontaminate import remove_contamination
from cartonwise.llm.line_dedup import remove_repeated_chunks
from cartonwise.llm.near_dedup import drop_near_duplicates
from cartonwise.llm.packing import pack_documents
from cartonwise.llm.quality_rules import apply_quality_rules, train_quality_model
from cartonwise.llm.queries import read


def _like(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.select(*(column(c) for c in docs.columns))


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    model = train_quality_model(docs, read(spark, folder, "labels"))
    names = ["doc_id", "text", *(c for c in docs.columns if c not in ("doc_id", "text"))]
    return _like(docs, apply_quality_rules(docs.select(*(column(c) for c in names)), model).filter("kept"))


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove runs of lines that an earlier document has; documents with nothing left go."""
    return _like(docs, remove_repeated_chunks(docs).filter((F.col("n_removed") == 0) | (F.trim("text") != "")))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, those that share four fifths of their shingles."""
    return drop_near_duplicates(docs, percent=80)


def benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove benchmark passages; documents that mostly consist of them go."""
    return remove_contamination(docs, read(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicates", near_copies),
    ("benchmark decontamination", benchmark),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written in the shared folder and read again."""
    root = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
