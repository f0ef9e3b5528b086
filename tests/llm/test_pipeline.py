"""The corpus pipeline stage by stage, over documents with planted copies, benchmark items and odd rows."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def words(text):
    return text.lower().split()


@pytest.fixture(scope="module")
def corpus(spark, data_dir, tmp_path_factory):
    """The given documents, altered for the test: the folder, the planted passage and item, and the altered ids."""
    source, folder = f"{data_dir}/sf0.01", str(tmp_path_factory.mktemp("corpus"))
    read = lambda name: spark.read.parquet(f"{source}/{name}.parquet")
    docs, schema = read("documents").toPandas(), read("documents").schema
    item = max(read("benchmark").toPandas()["text"], key=lambda t: len(t.split()))
    good = set(read("labels").filter("quality = 1 AND toxic = 0").toPandas()["doc_id"])
    alone = ~docs["text"].duplicated(keep=False) & docs["doc_id"].isin(good) & (docs["lang"] == "en")
    hosts = docs[alone & docs["text"].str.split().str.len().between(150, 400)].sort_values("doc_id")
    at = hosts.index[:5]
    first, second, copied, tested, repeated = (int(docs.at[i, "doc_id"]) for i in at)
    rng = random.Random(3)
    vocabulary = words(" ".join(hosts["text"]))
    passage = " ".join(rng.sample(vocabulary, 60))
    for i in at[:2]:
        docs.at[i, "text"] += "\n" + passage
    docs.at[at[3], "text"] += "\n" + item
    docs.at[at[2], "text"] = " ".join(docs.at[at[2], "text"].split())  # one line, so that its copy differs in every line
    near = docs.loc[[at[2]]].assign(doc_id=9_000_001, text=docs.at[at[2], "text"].replace(" ", " altered ", 1))
    odd = docs.loc[[at[0]] * 3].assign(doc_id=[9_000_002, 9_000_003, 9_000_004], text=[None, "", " ".join(rng.choices(vocabulary, k=200_000))])
    docs = pd.concat([docs, near, odd, docs.loc[[at[4]]]]).astype(object)
    docs = docs.where(docs.notna(), None)
    spark.createDataFrame([tuple(r) for r in docs.itertuples(index=False)], schema).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        read(name).write.parquet(f"{folder}/{name}.parquet")
    return folder, passage, item, first, second, copied, tested, repeated


def test_every_stage_does_its_work_and_keeps_clean_documents(spark, corpus, tmp_path):
    folder, passage, item, first, second, copied, tested, repeated = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name.replace(" ", "-"))
        stage(spark, results[-1], folder).write.parquet(path)
        results.append(spark.read.parquet(path))
    _, judged, lines, distinct, clean, packed = results
    text = lambda df, doc: [r.text for r in df.filter(F.col("doc_id") == doc).collect()]
    for result in (judged, lines, distinct, clean):
        assert result.columns == docs.columns

    # Documents without text fail the rules; labelled good ones stay.
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1 AND toxic = 0")
    long_enough = docs.join(labels, "doc_id", "left_semi").filter("size(split(text, ' ')) > 30")
    assert judged.filter("doc_id IN (9000002, 9000003)").count() == 0
    assert long_enough.join(judged, "doc_id", "left_semi").count() > 0.9 * long_enough.count()

    # The shared passage stays in one document only, and nothing else of the other is lost.
    before, after = text(judged, second)[0], text(lines, second)[0]
    assert passage in text(lines, first)[0] and words(after) == words(before.replace(passage, ""))

    # One of the near copies stays, and one of the repeated rows.
    assert distinct.filter(F.col("doc_id").isin(copied, 9_000_001)).count() == 1
    assert len(text(judged, repeated)) == 2 and len(text(distinct, repeated)) == 1

    # The benchmark item is gone, its document is not.
    left, tokens = " ".join(words(text(clean, tested)[0])), words(item)
    assert not any(" ".join(tokens[i : i + 10]) in left for i in range(max(len(tokens) - 9, 1)))
    assert " ".join(words(text(docs, tested)[0])[:50]) in left

    # Each document that is left is packed.
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in clean.select("doc_id").collect()}


def test_all_stages_in_one_run_and_no_documents(spark, corpus, tmp_path):
    folder = str(tmp_path / "empty")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, corpus[0]).count() > 0
    assert corpus_pipeline.run(spark, folder).count() == 0
