"""Packing documents into training sequences in order, cut where it hurts least.

Documents of a partition form one stream of token ids. A sequence may end at a document's end, after a
sentence, or within a long sentence; the cuts are chosen by dynamic programming to minimise padding plus
a penalty for each kind of cut. The cheapest start for a given end lies in a sliding window, which a
monotone queue keeps, so the work is linear in the number of possible cuts. The stream is settled in
stretches of bounded size; nothing is shuffled.
"""

from __future__ import annotations

import base64
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cartonwise.llm.arrays import column, slices

#: How a byte-level vocabulary of 50k entries splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The one special token of such a vocabulary. Its id follows the last rank, also where a text contains it.
END_OF_TEXT = "<|endoftext|>"

#: Padding tokens that a cut is worth avoiding for: after a sentence, and inside one.
SENTENCE_CUT, INNER_CUT = 1, 6
#: Inside a sentence, a cut is possible after so many tokens.
INNER_STEP = 16
STRETCH_TOKENS = 1 << 19

#: White space, as the split pattern has it, in runs too long for the tokenizer's own search.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")

_ENCODERS: dict[int, tuple] = {}


def _encoder(ranks: bytes):
    """The tokenizer and, for each id, whether a sentence or line can end with it; one per process."""
    if (key := hash(ranks)) not in _ENCODERS:
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        special = max(table.values()) + 1
        ends = np.zeros(special + 1, dtype=bool)
        ends[special] = True
        for token, number in table.items():
            ends[number] = token.rstrip()[-1:] in (b".", b"!", b"?") or b"\n" in token
        _ENCODERS[key] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: special}), ends
    return _ENCODERS[key]


def token_ids(encoder, text: str) -> list[int]:
    """The ids of a text. The split pattern takes a run of white space whole, but for its last character if
    more text follows; a very long run is cut out by that rule, since searching it overflows the stack."""
    ids, at = [], 0
    for gap in LONG_GAP.finditer(text):
        more = gap.end() < len(text) and not text.startswith(END_OF_TEXT, gap.end())
        ids += encoder.encode(text[at : gap.start()], allowed_special="all")
        at = gap.end() - more
        ids += encoder._encode_single_piece(text[gap.start() : at])
    return ids + encoder.encode(text[at:], allowed_special="all")


def choose_cuts(cuts: np.ndarray, penalties: np.ndarray, length: int, open_end: bool = False) -> list[int]:
    """The ends of the sequences of the cheapest packing of [0, cuts[-1]).

    ``cuts`` are the possible ends, rising, at most ``length`` apart; the last one is always used. With
    ``open_end`` the last sequence is not padded, so the others are filled first.
    """
    ends, extra = cuts.tolist(), penalties.tolist()
    come_from, costs = [0] * len(ends), [0] * len(ends)
    # Entries (place, cost + place, number of the cut); costs rise from left to right.
    queue = deque([(0, 0, -1)])
    for k, end in enumerate(ends):
        while queue[0][0] < end - length:
            queue.popleft()
        _, least, come_from[k] = queue[0]
        value = least + length + extra[k]
        costs[k] = value - end
        while queue and queue[-1][1] >= value:
            queue.pop()
        queue.append((end, value, k))
    if open_end and ends[-1] > length:
        first = int(np.searchsorted(cuts, ends[-1] - length))
        come_from[-1] = min(range(first, len(ends) - 1), key=costs.__getitem__)
    chosen, k = [], len(ends) - 1
    while k >= 0:
        chosen.append(ends[k])
        k = come_from[k]
    return chosen[::-1]


class _Stream:
    """Tokens of consecutive documents that are not yet in a settled sequence."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.tokens: list[np.ndarray] = []
        self.documents: list[tuple] = []  # id, place of its first token in the stream, number of tokens
        self.size = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.documents.append((doc_id, self.size, len(ids)))
        self.tokens.append(ids)
        self.size += len(ids)

    def settle(self, ends: np.ndarray, last: bool) -> tuple[np.ndarray, list[tuple]]:
        """Cut the stream; all but its last two sequences are settled, at the end of the partition all."""
        tokens = np.concatenate(self.tokens)
        starts = np.array([d[1] for d in self.documents])
        doc_ends = starts + [d[2] for d in self.documents]
        sentence = np.flatnonzero(ends[tokens]) + 1
        cuts = np.union1d(sentence, doc_ends[doc_ends > 0])
        gaps = np.diff(cuts, prepend=0)
        inner = [np.arange(c - g + INNER_STEP, c, INNER_STEP) for c, g in zip(cuts[gaps > INNER_STEP], gaps[gaps > INNER_STEP])]
        inner = np.concatenate([*inner, np.zeros(0, dtype=np.int64)])
        where = np.concatenate([cuts, inner])
        cost = np.concatenate([np.where(np.isin(cuts, doc_ends), 0, SENTENCE_CUT), np.full(len(inner), INNER_CUT)])
        order = np.argsort(where, kind="stable")
        bounds = choose_cuts(where[order], cost[order], self.length, open_end=True)
        if last:
            bounds = _tail_in_powers(bounds, self.length)
        elif len(bounds) > 2:
            bounds = bounds[:-2]
        else:
            return tokens[:0], []
        done = bounds[-1]
        sequence_starts = np.array([0, *bounds[:-1]])
        pieces = np.union1d(sequence_starts, starts[(starts >= 0) & (starts < done)])
        sequence = np.searchsorted(sequence_starts, pieces, side="right") - 1
        document = np.searchsorted(starts, pieces, side="right") - 1
        sizes = np.diff(pieces, append=done)
        rows = list(zip((self.documents[d][0] for d in document), (pieces - starts[document]).tolist(), sizes.tolist(),
                        (self.documents[d][2] for d in document), (sequence + self.sequence).tolist(), (pieces - sequence_starts[sequence]).tolist()))
        self.sequence += len(bounds)
        self.documents = [(i, at - done, n) for i, at, n in self.documents if at + n > done]
        self.tokens, self.size = [tokens[done:].copy()], self.size - done
        return tokens[:done], rows


def _tail_in_powers(bounds: list[int], length: int) -> list[int]:
    """Cut a short last sequence into lengths that are powers of two, which need no padding."""
    start = bounds[-2] if len(bounds) > 1 else 0
    rest, out = bounds[-1] - start, bounds[:-1]
    while rest:
        start += (part := min(1 << (rest.bit_length() - 1), length))
        rest -= part
        out.append(start)
    return out


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", length: int = 1024, end_id: int = 0,
                   stretch_tokens: int = STRETCH_TOKENS) -> DataFrame:
    """Pieces of documents, in order, dealt into sequences of at most ``length`` tokens.

    ``vocabulary`` is the path of a byte-level rank file. Every document's ids are followed by
    ``end_id``; a null text counts as empty. One row per piece: the document's id, ``start`` (its ids
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Rows that repeat an id are packed one by one. Cuts
    are settled whenever ``stretch_tokens`` have gathered.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    source = docs.select(column(id_col).alias("id"), column(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def batch(id_type: pa.DataType, tokens: np.ndarray, rows: list[tuple]) -> pa.RecordBatch:
        ids, starts, sizes, totals, sequences, offsets = zip(*rows)
        ends = np.cumsum((0, *sizes), dtype=np.int32) * np.int32(4)
        data = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(tokens))])
        wide = [pa.array(x, pa.int64()) for x in (starts, sizes, totals, sequences, offsets)]
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *wide[:2], data, *wide[2:]],
                                          names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ends = _encoder(ranks)
        stream = _Stream(length, TaskContext.get().partitionId() << 40)
        id_type = None
        for part in slices(batches, "text"):
            id_type = part.schema.field("id").type
            for doc_id, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                stream.add(doc_id, np.array([*token_ids(encoder, text or ""), end_id], dtype="<u4"))
                if stream.size >= stretch_tokens:
                    tokens, rows = stream.settle(ends, last=False)
                    if rows:
                        yield batch(id_type, tokens, rows)
        if stream.size:
            yield batch(id_type, *stream.settle(ends, last=True))

    out = source.mapInArrow(run, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return out.withColumnRenamed("id", id_col)
