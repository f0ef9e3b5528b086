"""Exact repeats: remove every byte that lies in a long string which also stands anywhere else.

1. Anchors. Every window of ``length`` bytes has an anchor: the place in it with the smallest hash. Equal
   windows have equal anchors at equal places, so only texts around anchors whose next ``CORE`` bytes
   occur twice can hold a repeat. Windows with the same anchor form one segment of text, at most 700
   bytes long; equal segments are counted together before anything is shuffled.
2. Suffix arrays. Segments around a shared anchor that differ are gathered in shards of bounded size.
   Each shard sorts its suffixes by Larsson-Sadakane refinement and takes common prefixes by Kasai's
   method; windows whose common prefix with a neighbour reaches ``length`` are repeats.
3. Merging. The segments of a very common anchor fill several shards. Each of those passes on one hash
   per distinct window, and windows that two shards have are repeats too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonwise.checkpoints import materialize
from cartonwise.llm.arrays import SpanHasher, add_text_columns, column, mix, slices, text_buffer
from cartonwise.llm.sieve import sieved

CORE = 100
#: Segments in one suffix array, about a megabyte.
SHARD_SEGMENTS = 1500


def suffix_array(data: np.ndarray) -> np.ndarray:
    """All suffixes in order: by their first eight bytes, then doubling the depth in unsorted groups only."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    keys = np.zeros(n, dtype=np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k : k + n]
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    # Zero bytes look like the end of the text to the first sort, so depth counts from one byte on there.
    depth = 8 if data.all() else 0
    if depth == 0:
        order = np.argsort(data, kind="stable")
        new = np.append(True, data[order][1:] != data[order][:-1])
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        depth = 1
    open_places = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(open_places):
        suffixes = order[open_places]
        group, following = rank[suffixes], rank[np.minimum(suffixes + depth, n)]
        by = np.lexsort((following, group))
        suffixes, group, following = suffixes[by], group[by], following[by]
        order[open_places] = suffixes
        new = np.append(True, (group[1:] != group[:-1]) | (following[1:] != following[:-1]))
        rank[suffixes] = open_places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        open_places = open_places[~(new & np.append(new[1:], True))]
        depth *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int, lane: int = 1024) -> np.ndarray:
    """For each place of the text, the common prefix with the suffix before it in order, up to ``most``.

    Kasai's method: from one place to the next, the prefix shrinks by one byte at most. Stretches of the
    text are walked side by side, one step of each at a time.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    out = np.zeros(n, dtype=np.int32)
    at = np.arange(0, n, lane)
    stop, size = np.minimum(at + lane, n), np.zeros(len(at), dtype=np.int64)
    while len(at):
        other = before[at]
        a, b = at + size, other + size
        longer = (other >= 0) & (size < most) & (np.maximum(a, b) < n)
        longer &= data[np.minimum(a, n - 1)] == data[np.minimum(b, n - 1)]
        over = ~longer
        out[at[over]] = size[over]
        size = np.where(longer, size + 1, np.maximum(size - 1, 0))
        at = at + over
        if (at == stop).any():
            left = at < stop
            at, stop, size = at[left], stop[left], size[left]
    return out


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with the same anchor: text, first start, last start, core hash, segment hash."""
    reach = length - CORE + 1
    last_start = np.repeat(offsets[1:], np.diff(offsets)) - length
    starts = np.flatnonzero(np.arange(len(data)) <= last_start)
    if len(starts) == 0:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    low = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    word = sum(low[k : k + len(data)] << np.uint64(8 * k) for k in range(8))
    least = ((word * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data), dtype=np.uint64)
    width = 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchor = (np.minimum(least[starts], least[starts + reach - width]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)))
    first, last, anchor = starts[begins], starts[np.append(begins[1:], len(starts)) - 1], anchor[begins]
    text = np.searchsorted(offsets, first, side="right") - 1
    hashes = SpanHasher(data)
    whole = mix(hashes(first, last + length) + (anchor - first).astype(np.uint64))
    return text, first - offsets[text], last - offsets[text], hashes(anchor, anchor + CORE).view(np.int64), whole.view(np.int64)


def _marks(docs: DataFrame, text_col: str, length: int) -> DataFrame:
    """(text, first, last, core, whole): every segment of every text; ``text`` is a hash of the whole text."""
    source = docs.select(F.xxhash64(column(text_col)).alias("key"), column(text_col).cast("string").alias("text"))

    def run(batches):
        for part in slices(batches, "text"):
            text, *columns = segments(*text_buffer(part.column("text")), length)
            yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(text)), *map(pa.array, columns)],
                                             names=["text", "first", "last", "core", "whole"])

    return source.mapInArrow(run, "text long, first long, last long, core long, whole long")


def _cut_out(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted segments of each text."""

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                data = batch.column("body")[row].as_buffer()
                wanted = batch.column("wanted")[row].as_py()
                yield pa.RecordBatch.from_pylist(
                    [{**w, "bytes": bytes(data[w["first"] : w["last"] + length])} for w in wanted],
                    schema=pa.schema([("first", pa.int64()), ("last", pa.int64()), ("core", pa.int64()), ("whole", pa.int64()),
                                      ("parts", pa.int64()), ("bytes", pa.binary())]))

    return texts.mapInArrow(run, "first long, last long, core long, whole long, parts long, bytes binary")


def _shard(length: int):
    """Repeated windows of one shard: their lowest and highest place per segment, and windows to merge."""

    def find(shard: pa.Table) -> pa.Table:
        pieces = shard.column("bytes").to_pylist()
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        sizes = np.array([len(p) for p in pieces])
        first = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(pieces)), sizes)
        order = suffix_array(data)
        alike = np.cumsum(common_prefixes(data, order, length)[order] < length)  # one number per distinct window
        fits = (first + sizes)[owner[order]] - order >= length
        places, alike = order[fits], alike[fits]
        count = np.bincount(alike)
        found = np.sort(places[count[alike] > 1])
        begins = np.flatnonzero(np.diff(owner[found], prepend=-1))
        segment = owner[found[begins]]
        low, high = found[begins] - first[segment], found[np.append(begins[1:], len(found)) - 1] - first[segment] if len(found) else found
        split = shard.column("parts").to_numpy()[owner[places]] > 1
        _, one = np.unique(alike[split], return_index=True)
        open_places = places[split][one]
        windows = SpanHasher(data)(open_places, open_places + length).view(np.int64)
        rows = np.concatenate([segment, owner[open_places]])
        offsets = open_places - first[owner[open_places]]
        return pa.table({
            "core": shard.column("core").take(pa.array(rows)), "whole": shard.column("whole").take(pa.array(rows)),
            "low": np.concatenate([low, offsets]), "high": np.concatenate([high, offsets]),
            "window": pa.array(np.concatenate([np.zeros(len(segment), dtype=np.int64), windows]), mask=np.arange(len(rows)) < len(segment))})

    return find


def find_repeats(docs: DataFrame, text_col: str = "text", length: int = 400) -> DataFrame:
    """(text, spans): for every text with repeats, by the hash of the text, its repeated byte ranges."""
    marks = materialize(_marks(docs, text_col, length))
    kinds = marks.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min("text").alias("holder"))
    cores = kinds.groupBy("core").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).filter("total > 1")
    shared = materialize(marks.join(kinds.join(cores, "core"), ["core", "whole"]))
    # Segments that differ from all others at their anchor need a look inside; so do those they may overlap.
    contested = shared.filter("kinds > 1 AND text = holder").dropDuplicates(["core", "whole"])
    wanted = contested.groupBy("text").agg(F.collect_list(F.struct(
        "first", "last", "core", "whole", F.ceil(F.col("kinds") / SHARD_SEGMENTS).alias("parts"))).alias("wanted"))
    bodies = docs.select(F.xxhash64(column(text_col)).alias("key"), F.encode(column(text_col).cast("string"), "UTF-8").alias("body"))
    bodies = sieved(bodies, "key", wanted, "text").join(wanted, F.col("key") == F.col("text")).dropDuplicates(["key"]).select("body", "wanted")
    shards = max(1, contested.count() // SHARD_SEGMENTS)
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("whole"), F.col("parts"))).otherwise(0)
    place = F.when(F.col("parts") > 1, F.xxhash64("core", part)).otherwise(F.pmod(F.xxhash64("core"), F.lit(shards)))
    found = materialize(_cut_out(bodies, length).groupBy(place.alias("shard")).applyInArrow(
        _shard(length), "core long, whole long, low long, high long, window long"))
    between = found.filter("window IS NOT NULL").groupBy("window").agg(F.collect_list(F.struct("core", "whole", "low", "high")).alias("places"))
    between = between.filter(F.size("places") > 1).select(F.inline("places"))
    inside = found.filter("window IS NULL").drop("window").union(between).groupBy("core", "whole").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    whole = shared.filter("n > 1").select("text", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    partly = shared.filter("n = 1 AND kinds > 1").join(inside, ["core", "whole"]).select(
        "text", (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + length).alias("end"))
    return whole.union(partly).groupBy("text").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))


def remove_repeats(docs: DataFrame, text_col: str = "text", length: int = 400) -> DataFrame:
    """``docs`` with ``n_bytes``, ``removed`` (byte ranges), ``n_removed``, ``n_spans`` and ``kept`` (bytes).

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in the same text
    or another; copies go altogether. Matches never cross texts. ``kept`` is binary, as a range may end
    inside a character. A null text counts as empty. Rows that repeat are copies of each other. Columns
    of the input named like a new one are replaced.
    """
    spans = find_repeats(docs, text_col, length)
    keyed = docs.withColumn("_key", F.xxhash64(column(text_col)))
    joined = keyed.join(spans.select(F.col("text").alias("_text_key"), F.col("spans").alias("_spans")), F.col("_key") == F.col("_text_key"), "left")
    return _without_spans(joined.drop("_key", "_text_key"), text_col)


def _without_spans(docs: DataFrame, text_col: str) -> DataFrame:
    """Apply ``_spans``; they travel in front of the text, as the text column is all that the work sees."""
    packed = F.concat_ws(",", F.transform("_spans", lambda s: F.concat_ws("-", s["start"], s["end"])))
    packed = docs.withColumn("_packed", F.concat(F.coalesce(packed, F.lit("")), F.lit("\n"), F.coalesce(column(text_col).cast("string"), F.lit(""))))
    range_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def work(texts: pa.Array) -> list:
        rows = {"n_bytes": [], "removed": [], "n_removed": [], "n_spans": [], "kept": []}
        for text in texts:
            head, _, body = text.as_buffer().to_pybytes().partition(b"\n")
            merged: list[list[int]] = []
            for start, end in (map(int, s.split(b"-")) for s in head.split(b",") if s):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            edges = [0, *(x for span in merged for x in span), len(body)]
            rows["n_bytes"].append(len(body))
            rows["removed"].append([{"start": a, "end": b} for a, b in merged])
            rows["n_removed"].append(sum(b - a for a, b in merged))
            rows["n_spans"].append(len(merged))
            rows["kept"].append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return [rows["n_bytes"], pa.array(rows["removed"], range_type), rows["n_removed"], rows["n_spans"], pa.array(rows["kept"], pa.binary())]

    fields = "n_bytes long, removed array<struct<start:bigint,end:bigint>>, n_removed long, n_spans long, kept binary"
    return add_text_columns(packed.drop("_spans"), "_packed", fields, work, keep_text=False)
