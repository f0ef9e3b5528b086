"""A hierarchical Pitman-Yor language model over words, trained and applied on Spark.

Every word of the vocabulary has a restaurant for what follows it anywhere in the corpus. These restaurants
share a parent, the corpus restaurant, which falls back to a uniform choice among known words and one
unknown word. A document that is scored adds a restaurant of its own, which remembers what it has said so
far. So a word's chance depends on the word before it, on its document, and on the whole corpus.

Training seats the customers of each restaurant at tables by Gibbs sampling; every table is a customer of
the parent. Several chains run side by side, and chances are averaged over them.

The corpus is cut into blocks of about a million words, which stay where they are. Blocks agree on global
numbers by exchange: each sends its distinct words and word pairs, hashed and sorted, to shards by hash
range; the shards add up the numbers and answer each block about its own keys only. A pair's seating follows
from global numbers and the pair's hash, so all blocks that hold it seat it alike, one of them reports its
tables, and scores do not depend on how documents are dealt into blocks.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonwise.checkpoints import checkpoint_root, materialize
from cartonwise.llm.arrays import column, mix, slices, split_words, text_buffer

#: Discount and concentration of document restaurants, of those after a word, and of the corpus restaurant.
DOC_DISCOUNT, DOC_STRENGTH = 0.8, 100.0
PAIR_DISCOUNT, PAIR_STRENGTH = 0.9, 20.0
CORPUS_DISCOUNT, CORPUS_STRENGTH = 0.9, 1.0
CHAINS, SWEEPS = 3, 2
BLOCK_TOKENS = 1_000_000

_END = mix(np.array([0x5E9], dtype=np.uint64))[0]


def seat(customers: np.ndarray, pull: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Tables taken by ``customers`` who want the same dish, one number per dish and restaurant.

    A new table is as likely as ``pull`` against the customers seated less the discount of their tables. The
    first sixteen customers sit down one by one, later ones in groups that double, each of which opens its
    expected number of tables, rounded up or down at random. Chance comes from ``keys``.
    """
    tables, active, seated = np.minimum(customers, 1).astype(np.float64), np.flatnonzero(customers > 1), 1
    while len(active):
        group = max(seated // 4, 1)
        size = np.minimum(group, customers[active] - seated)
        middle, chance = (size - 1) / 2, 0.0
        for _ in range(3):  # the tables that a group opens make further ones likelier
            held = seated + middle - PAIR_DISCOUNT * (tables[active] + middle * chance)
            chance = pull[active] / (pull[active] + held)
        luck = (mix(keys[active] + np.uint64(seated)) >> np.uint64(11)) * 2.0**-53
        tables[active] += np.floor(size * chance + luck)
        seated += group
        active = active[customers[active] > seated]
    return tables


def pair_chances(count: np.ndarray, tables: np.ndarray, followed: np.ndarray, all_tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Chances of words that came ``count`` times after a word, at ``tables`` of its ``all_tables`` tables."""
    return (count - PAIR_DISCOUNT * tables + (PAIR_STRENGTH + PAIR_DISCOUNT * all_tables) * parent) / (PAIR_STRENGTH + followed)


def corpus_chances(customers: np.ndarray, everyone: float, types: int) -> np.ndarray:
    """Chances of words with ``customers`` out of ``everyone`` in the corpus restaurant, one table per known word."""
    return (np.maximum(customers - CORPUS_DISCOUNT, 0) + (CORPUS_STRENGTH + CORPUS_DISCOUNT * types) / (types + 1)) / (CORPUS_STRENGTH + everyone)


def log_chances(owner_sizes: np.ndarray, local: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """log10 of each token's chance, given the document before it and the chance ``expected`` without it."""
    first = np.cumsum(owner_sizes) - owner_sizes
    owner = np.repeat(np.arange(len(owner_sizes)), owner_sizes)
    place = np.arange(len(local)) - first[owner]
    keys = owner * (int(local.max(initial=0)) + 1) + local
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    said = np.empty(len(local), dtype=np.int64)  # times the word stood in this document before
    said[order] = np.arange(len(local)) - np.repeat(run_starts, np.diff(run_starts, append=len(local)))
    new = np.cumsum(said == 0) - (said == 0)
    distinct = new - new[first][owner]
    own = np.where(said > 0, said - DOC_DISCOUNT, 0)
    return np.log10((own + (DOC_STRENGTH + DOC_DISCOUNT * distinct) * expected) / (DOC_STRENGTH + place))


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte by byte of equal rank, so that small ones take little room."""
    planes = np.ascontiguousarray(values.astype(np.int64, copy=False).reshape(-1, 1).view(np.uint8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).ravel()


def _blocks(docs: DataFrame, id_col: str, text_col: str, train: Column) -> DataFrame:
    """One row per block of whole documents: ids, sizes, word hashes, and each token's place among them."""
    source = docs.select(column(id_col).alias("id"), column(text_col).cast("string").alias("text"), F.coalesce(train, F.lit(False)).alias("train"))

    def finish(number: int, parts: list) -> pa.RecordBatch:
        words, local = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        ids = pa.Table.from_batches([p[2] for p in parts]).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, ids.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(ids)
        steps = np.diff(words.view(np.int64), prepend=0)
        packed = [sink.getvalue().to_pybytes(), pack(np.concatenate([p[1] for p in parts])), pack(steps), pack(local)]
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in (number, *packed)], names=["block", "ids", "sizes", "words", "tokens"])

    def run(batches):
        number, parts, held = TaskContext.get().partitionId() << 32, [], 0
        for part in slices(batches, "text"):
            words = split_words(*text_buffer(part.column("text")))
            parts.append((np.insert(words.hashes, words.first[1:], _END), words.counts + 1, part.select(["id", "train"])))
            held += len(parts[-1][0])
            if held >= BLOCK_TOKENS:
                yield finish(number, parts)
                number, parts, held = number + 1, [], 0
        if parts:
            yield finish(number, parts)

    return source.mapInArrow(run, "block long, ids binary, sizes binary, words binary, tokens binary")


def _keep_in_place(blocks: DataFrame) -> DataFrame:
    """Write the blocks bucketed by number, so that answers can join them without moving them again."""
    spark, name = blocks.sparkSession, f"blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks.write.bucketBy(buckets, "block").option("path", f"{checkpoint_root(spark)}/cartonwise/{name}").saveAsTable(name)
    return spark.table(name)


class _Block:
    """The tokens of a block, its distinct words and word pairs, and the global numbers known of them."""

    def __init__(self, row: dict):
        self.ids = pa.ipc.open_stream(row["ids"]).read_all().combine_chunks()
        self.sizes, self.local = unpack(row["sizes"]), unpack(row["tokens"])
        self.words = np.cumsum(unpack(row["words"])).view(np.uint64)
        # Every document ends with the same token, which thus also stands before the first word of the next.
        end = int(np.searchsorted(self.words, _END))
        self.before = np.concatenate([[end], self.local[:-1]])
        pairs, self.pair_at = np.unique(self.before * len(self.words) + self.local, return_inverse=True)
        self.context, self.word = np.divmod(pairs, len(self.words))
        self.pair_keys = mix(self.words[self.context] * np.uint64(3) + self.words[self.word])
        self.keys = np.concatenate([self.words, self.pair_keys])
        self.order = np.argsort(self.keys)

    def counts(self) -> np.ndarray:
        """Training counts: a row for words and one for pairs."""
        trained = np.repeat(self.ids.column("train").to_numpy(), self.sizes)
        out = np.zeros((2, len(self.keys)), dtype=np.int64)
        out[0, : len(self.words)] = np.bincount(self.local[trained], minlength=len(self.words))
        out[1, len(self.words) :] = np.bincount(self.pair_at[trained], minlength=len(self.context))
        return out

    def learn_counts(self, answer: list) -> None:
        found = np.empty((3, len(self.keys)), dtype=np.int64)
        found[:, self.order] = _joined(answer, 3)
        self.count, (self.pair_count, mine) = found[0, : len(self.words)], found[1:, len(self.words) :]
        self.mine = np.flatnonzero(mine)
        # A word seen once has one table everywhere, so only the others are exchanged again.
        self.common = np.flatnonzero(self.count > 1)

    def restaurants(self, answer: list | None) -> np.ndarray:
        """Per chain, each word's customers in the corpus restaurant and the tables of what follows it."""
        out = np.tile(self.count, (2 * CHAINS, 1))  # at first, all customers have tables of their own
        if answer is not None:
            out[:, self.common] = _joined(answer, 2 * CHAINS + 1)[:-1]
        return out

    def seated(self, known: np.ndarray, everyone: list[int], types: int, sweep: int, pairs: np.ndarray | slice = slice(None)) -> list[np.ndarray]:
        """Per chain, the tables of each of ``pairs`` after one more sweep."""
        out = []
        for chain in range(CHAINS):
            parent = corpus_chances(known[chain], everyone[chain], types)[self.word[pairs]]
            pull = (PAIR_STRENGTH + PAIR_DISCOUNT * known[CHAINS + chain][self.context[pairs]]) * parent
            out.append(seat(self.pair_count[pairs], pull, mix(self.pair_keys[pairs] + np.uint64(1 + chain + CHAINS * sweep))))
        return out

    def tables(self, seated: list[np.ndarray]) -> np.ndarray:
        """What this block reports of its common words once its pairs in ``mine`` are ``seated``: tables that serve and that follow them."""
        sums = [np.bincount(at[self.mine], t, len(self.words)) for at in (self.word, self.context) for t in seated]
        return np.array(sums)[:, self.common].astype(np.int64)


def _joined(answer: list, rows: int) -> np.ndarray:
    return np.concatenate([unpack(part["data"]).reshape(rows, -1) for part in answer], axis=1)


def _messages(number: int, keys: np.ndarray, values: np.ndarray, shards: int) -> pa.RecordBatch:
    """Sorted ``keys`` with their columns of ``values``, cut by hash range into one message per shard."""
    shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    numbers, starts = np.unique(shard, return_index=True)
    spans = list(zip(starts, [*starts[1:], len(keys)]))
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers), pa.array(np.full(len(numbers), number)), pa.array([pack(np.diff(keys[a:b].view(np.int64), prepend=0)) for a, b in spans], pa.binary()),
         pa.array([pack(values[:, a:b].ravel()) for a, b in spans], pa.binary())], names=["shard", "block", "keys", "data"])


def _exchange(messages: DataFrame, name: str) -> tuple[DataFrame, np.ndarray]:
    """Add up the numbers of equal keys and answer every block about its keys, in its order.

    An answer's last row marks the keys that this block reports on. Also returns, for each row of numbers, how
    many keys have any, and their sum. There are as many shards as blocks, so a shard is no larger than a block.
    """

    def merge(group: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k)) for k in group.column("keys").to_pylist()]
        values = np.concatenate([unpack(v).reshape(-1, len(k)) for v, k in zip(group.column("data").to_pylist(), keys)], axis=1)
        distinct, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = np.array([np.bincount(at, row, len(distinct)) for row in values]).astype(np.int64)
        reports = np.zeros(len(at), dtype=np.int64)
        reports[first] = 1
        ends = np.cumsum([len(k) for k in keys])
        answers = [pack(np.concatenate([totals[:, at[a:b]].ravel(), reports[a:b]])) for a, b in zip([0, *ends[:-1]], ends)]
        sums = [np.concatenate([(totals > 0).sum(axis=1), totals.sum(axis=1)]).tolist()] + [None] * (len(keys) - 1)
        return pa.table({"shard": group.column("shard"), "block": group.column("block"), "data": pa.array(answers, pa.binary()), "sums": pa.array(sums, pa.list_(pa.int64()))})

    answers = materialize(messages.groupBy("shard").applyInArrow(merge, "shard long, block long, data binary, sums array<long>"))
    sums = answers.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()  # a few numbers
    by_block = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "data"))).alias(name))
    return by_block, np.array([s[1] for s in sums], dtype=np.int64).reshape(2, -1)


def _each_block(blocks: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work`` (number, row) to the blocks, one at a time."""

    def run(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                yield work(row.pop("block"), row)

    return blocks.mapInArrow(run, schema)


def score_documents(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the documents where ``train`` holds and score all of them.

    Tokens are lower-cased words between white space, then one end token. Returns per document: its id,
    ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (all of them),
    ``base_score`` (a smoothed count of single words) and ``score``, both log10 probabilities of the
    text; perplexity is ``10 ** (-score / n_tokens)``. A null text counts as empty and has the end token
    only. Rows that repeat an id are scored one by one. With nothing to train on, all words are unknown.
    """
    kind = docs.select(column(id_col)).schema[0].dataType.simpleString()
    schema = f"id {kind}, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    blocks = _keep_in_place(_blocks(docs, id_col, text_col, train))
    shards = blocks.count()
    if shards == 0:
        return docs.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    message = "shard long, block long, keys binary, data binary"

    def count(number: int, row: dict) -> pa.RecordBatch:
        block = _Block(row)
        return _messages(number, block.keys[block.order], block.counts()[:, block.order], shards)

    counts, sums = _exchange(_each_block(blocks, count, message), "counts")
    types, tokens = int(sums[0, 0]), int(sums[1, 0])
    known = blocks.join(counts, "block")

    def sweeper(sweep: int, everyone: list[int]):
        def work(number: int, row: dict) -> pa.RecordBatch:
            block = _Block(row)
            block.learn_counts(row["counts"])
            # Other blocks seat and report the pairs that are not this block's own.
            seated = block.seated(block.restaurants(row.get("before")), everyone, types, sweep, block.mine)
            return _messages(number, block.words[block.common], block.tables(seated), shards)

        return work

    before, now, everyone_now = None, None, [tokens] * CHAINS
    for sweep in range(SWEEPS):
        before, everyone = now, everyone_now
        source = known if before is None else known.join(before.withColumnRenamed("now", "before"), "block", "left")
        now, sums = _exchange(_each_block(source, sweeper(sweep, everyone), message), "now")
        # Words seen once are not exchanged: each is one customer in the corpus restaurant.
        everyone_now = [int(s) + types - int(sums[0, 0]) for s in sums[1, :CHAINS]] if sums.size else [types] * CHAINS
    source = known.join(now, "block", "left")
    if before is not None:
        source = source.join(before.withColumnRenamed("now", "before"), "block", "left")

    def score(number: int, row: dict) -> pa.RecordBatch:
        block = _Block(row)
        block.learn_counts(row["counts"])
        seated = block.seated(block.restaurants(row.get("before")), everyone, types, SWEEPS - 1)
        found, expected = block.restaurants(row["now"]), np.zeros(len(block.word))
        for chain, tables in enumerate(seated):
            parent = corpus_chances(found[chain], everyone_now[chain], types)[block.word]
            expected += pair_chances(block.pair_count, tables, block.count[block.context], found[CHAINS + chain][block.context], parent) / CHAINS
        base = np.log10((block.count + 0.5) / (tokens + 0.5 * (types + 1)))[block.local]
        sizes, first = block.sizes, np.cumsum(block.sizes) - block.sizes
        return pa.RecordBatch.from_arrays(
            [block.ids.column("id").combine_chunks(), block.ids.column("train").combine_chunks(), pa.array(sizes),
             pa.array(np.add.reduceat((block.count > 0)[block.local].astype(np.int64), first)), pa.array(np.full(len(sizes), tokens)),
             pa.array(np.add.reduceat(base, first)), pa.array(np.add.reduceat(log_chances(sizes, block.local, expected[block.pair_at]), first))],
            names=["id", "trained", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _each_block(source, score, schema).withColumnRenamed("id", id_col)
