"""Shards of nearly equal bytes that keep their rows when a shard is added; texts are made up for the test."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cartonwise.llm.sharding import number_rows, shard_rows, text_size, write_shards


def placed(df, *names):
    return {r.doc_id: tuple(r[n] for n in names) for r in df.select("doc_id", *names).collect()}


def test_shards_hold_nearly_equal_bytes_and_an_added_one_only_takes(spark, docs_of, tmp_path):
    docs = docs_of([(i, "x" * (i * 37 % 900)) for i in range(3000)])
    sharded = shard_rows(docs, str(tmp_path / "map"), 7, slots=512)
    before, sizes = placed(sharded, "shard"), Counter()
    for i, (shard,) in before.items():
        sizes[shard] += i * 37 % 900 + 16
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 7
    after = placed(shard_rows(docs, str(tmp_path / "map"), 8, slots=512), "shard")
    moved = {i for i in before if before[i] != after[i]}
    assert {after[i] for i in moved} == {(7,)} and len(moved) < 3000 / 6
    assert placed(sharded, "shard") == before  # the first version of the map is still there
    fewer = placed(shard_rows(docs, str(tmp_path / "map"), 3, slots=512), "shard")
    assert {s for s, in fewer.values()} == {0, 1, 2}


def test_rows_are_numbered_without_gaps_in_every_shard(spark, tmp_path):
    rows = [(None, "a", 1)] * 3 + [(5, None, 2), (5, "", 3), (5, "", 3)] + [(i, "é" * i, 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, SHARD int")
    got = number_rows(shard_rows(docs, str(tmp_path / "map"), 4)).collect()
    places = defaultdict(list)
    for r in got:
        places[r.shard].append(r.place)
    assert len(got) == len(rows) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert len({r.shard for r in got if r.doc_id == 5}) == 1 and len({r.shard for r in got if r.doc_id is None}) == 1
    empty = shard_rows(docs.limit(0), str(tmp_path / "other"), 4)
    assert number_rows(empty).count() == 0


def test_shards_are_written_whole(spark, docs_of, tmp_path):
    docs = docs_of([(i, f"text {i}") for i in range(50)])
    write_shards(shard_rows(docs, str(tmp_path / "map"), 3), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted((r.doc_id, r.text) for r in back.collect()) == [(i, f"text {i}") for i in range(50)]
    assert back.agg(F.sum(text_size(F.col("text")))).first()[0] == sum(len(f"text {i}") + 16 for i in range(50))
