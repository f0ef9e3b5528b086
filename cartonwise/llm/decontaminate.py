"""Benchmark decontamination: find and remove passages that documents share with test items.

The words of all test items form one generalised suffix automaton. Each document's words are streamed
through it; at every word the automaton gives the longest passage ending there that some item has. A
passage of ``min_words`` words or more is contamination, and so is a whole item that is shorter.

The automaton is sent to the executors, so its size is bounded: items are cut into overlapping pieces
and dealt into blocks of about ``BLOCK_CHARS`` characters. A benchmark larger than one block is matched
block after block, each against all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonwise.checkpoints import materialize
from cartonwise.llm.arrays import ALNUM, Words, add_text_columns, column, split_words, text_buffer

BLOCK_CHARS = 2_000_000

COLUMNS = "n_words long, hit_spans array<struct<first:int,end:int,start_byte:int,end_byte:int>>, hit_items array<string>"


class ItemAutomaton:
    """Generalised suffix automaton over the word sequences of test items.

    ``match`` finds the passages of a word sequence that items share, and those items.
    """

    def __init__(self, items: Iterable[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.names: list[str] = []
        sequences = []
        for name, words in items:
            if words:
                sequences.append((len(self.names), words))
                self.names.append(name)
                self._insert(words)
        self.shortest = min([window, *(len(w) for _, w in sequences)])
        self._items: dict[int, set[int]] = {}
        self._short: dict[int, list[tuple[int, int]]] = {}
        for item, words in sequences:
            self._mark(item, words)

    def _insert(self, words: list[int]) -> None:
        last = 0
        for w in words:
            known = self.next[last].get(w)
            if known is not None and self.length[known] == self.length[last] + 1:
                last = known
                continue
            if known is not None:
                last = self._clone(last, w, known)
                continue
            new = self._state(self.length[last] + 1, {})
            at = last
            while at >= 0 and w not in self.next[at]:
                self.next[at][w] = new
                at = self.link[at]
            if at >= 0:
                target = self.next[at][w]
                self.link[new] = target if self.length[target] == self.length[at] + 1 else self._clone(at, w, target)
            last = new

    def _state(self, length: int, following: dict[int, int], link: int = 0) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _clone(self, at: int, w: int, target: int) -> int:
        copy = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while at >= 0 and self.next[at].get(w) == target:
            self.next[at][w] = copy
            at = self.link[at]
        return copy

    def _step(self, state: int, length: int, w: int) -> tuple[int, int]:
        while w not in self.next[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            length = self.length[state]
        return self.next[state][w], length + 1

    def _at_window(self, state: int) -> int:
        """The state of the last ``window`` words of a passage that is at least as long."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _mark(self, item: int, words: list[int]) -> None:
        state = length = 0
        for w in words:
            state, length = self._step(state, length, w)
            if length >= self.window:
                self._items.setdefault(self._at_window(state), set()).add(item)
        if len(words) < self.window:
            self._short.setdefault(state, []).append((len(words), item))

    def _short_items(self, state: int, length: int) -> list[tuple[int, int]]:
        """Whole items of fewer than ``window`` words that end a passage of ``length`` words."""
        found = []
        while state > 0:
            found += [x for x in self._short.get(state, ()) if x[0] <= length]
            state = self.link[state]
        return found

    def match(self, words: list[int], first: int, spans: list[list[int]], items: set[int]) -> None:
        """Match one run of known words; add the hit spans [from, to) and the items."""
        state = length = 0
        for at, w in enumerate(words, first + 1):
            state, length = self._step(state, length, w)
            reach = length if length >= self.window else 0
            if reach:
                items |= self._items[self._at_window(state)]
            if self._short:
                for n, item in self._short_items(state, length):
                    items.add(item)
                    reach = max(reach, n)
            if reach:
                start = at - reach
                while spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append([start, at])


def _pieces(words: Words, names: list[str], window: int, most: int = 50_000) -> Iterable[tuple[str, np.ndarray]]:
    """Items as word hashes; a very long item in pieces that overlap by all but one word of a window."""
    for name, a, b in zip(names, words.first[:-1], words.first[1:]):
        for start in range(a, max(b - window + 1, a + 1), most):
            yield name, words.hashes[start : min(b, start + most + window - 1)]


def _matcher(names: list[str], texts: list[str], window: int) -> Callable[[Words], tuple[list, list]]:
    """Build the automaton of one block; the result maps documents to their hit spans and items."""
    words = split_words(*text_buffer(pa.array(texts, pa.string())), ALNUM)
    known = np.unique(words.hashes)
    items = [(name, np.searchsorted(known, piece).tolist()) for name, piece in _pieces(words, names, window)]
    automaton = ItemAutomaton(items, window)
    likely = np.zeros(1 << 20, dtype=bool)
    likely[known >> np.uint64(44)] = True

    def find(words: Words) -> tuple[list, list]:
        n = len(words.first) - 1
        spans, hits = [[] for _ in range(n)], [set() for _ in range(n)]
        maybe = np.flatnonzero(likely[words.hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(known, words.hashes[maybe]), max(len(known) - 1, 0))
        right = known[place] == words.hashes[maybe] if len(known) else np.zeros(len(maybe), dtype=bool)
        at, ids, owner = maybe[right], place[right], words.owners[maybe[right]]
        # Only unbroken runs of item words that are as long as the shortest passage can hold one.
        cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(owner) != 0)) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(at))
        long = ends - starts >= automaton.shortest
        for a, b in zip(starts[long], ends[long]) if len(at) else ():
            doc = owner[a]
            automaton.match(ids[a:b].tolist(), int(at[a] - words.first[doc]), spans[doc], hits[doc])
        return spans, [{automaton.names[i] for i in x} for x in hits]

    return find


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterable[tuple[list[str], list[str]]]:
    """The test items in blocks of bounded size, one at a time: their names and texts."""
    items = benchmark.filter(column(text_col).isNotNull()).select(
        F.coalesce(column(id_col).cast("string"), F.lit("")).alias("name"), column(text_col).cast("string").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + 2 * chars // BLOCK_CHARS if chars > BLOCK_CHARS else 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()
        yield [r["name"] for r in rows], [r["text"] for r in rows]


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", min_words: int = 10) -> DataFrame:
    """Add each document's word count, its contaminated spans and the items they come from.

    Words are runs of letters, digits and characters beyond ASCII, compared in lower case (A-Z).
    Spans are maximal, in words and in UTF-8 bytes. Null and empty texts, and an empty benchmark, give
    no spans; items without words match nothing; repeated items count once by id. Columns of the input
    that are named like a new one are replaced.
    """
    out = docs
    for number, (names, texts) in enumerate(item_blocks(benchmark, item_id_col, item_text_col)):
        find = _matcher(names, texts, min_words)

        def work(column_of_texts: pa.Array, find=find) -> list:
            words = split_words(*text_buffer(column_of_texts), ALNUM)
            spans, items = find(words)
            base = text_buffer(column_of_texts)[1]
            placed = [[(a, b, int(words.starts[words.first[i] + a] - base[i]), int(words.ends[words.first[i] + b - 1] - base[i]))
                       for a, b in found] for i, found in enumerate(spans)]
            span = pa.struct([(x, pa.int32()) for x in ("first", "end", "start_byte", "end_byte")])
            return [words.counts, pa.array([[dict(zip(("first", "end", "start_byte", "end_byte"), s)) for s in x] for x in placed], pa.list_(span)),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string()))]

        if number == 0:
            out = add_text_columns(docs, text_col, COLUMNS, work)
            continue
        earlier = materialize(out.withColumnsRenamed({"hit_spans": "_earlier_spans", "hit_items": "_earlier_items"}))
        out = add_text_columns(earlier, text_col, COLUMNS, work)
        out = out.withColumns({
            "hit_spans": _merged(F.concat("_earlier_spans", "hit_spans")),
            "hit_items": F.array_sort(F.array_union("_earlier_items", "hit_items")),
        }).drop("_earlier_spans", "_earlier_items")
    return out


def _merged(spans):
    """Maximal spans from overlapping ones."""
    start = F.slice(spans, 1, 0)

    def add(done, s):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["first"].alias("first"), F.greatest(last["end"], s["end"]).alias("end"),
                          last["start_byte"].alias("start_byte"), F.greatest(last["end_byte"], s["end_byte"]).alias("end_byte"))
        return F.when((F.size(done) > 0) & (last["end"] >= s["first"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.array_sort(spans), start, add)


def remove_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", max_share: float = 0.5, **options) -> DataFrame:
    """The documents without their contaminated spans.

    A document of which more than ``max_share`` of the words is contaminated goes altogether. The
    columns stay those of ``docs``; options are those of :func:`find_contamination`.
    """
    found = find_contamination(docs, benchmark, text_col, **options)
    hit = F.aggregate("hit_spans", F.lit(0), lambda n, s: n + s["end"] - s["first"])
    raw = F.encode(column(text_col), "UTF-8")
    size = F.octet_length(column(text_col))
    ends = F.concat(F.transform("hit_spans", lambda s: s["start_byte"]), F.array(size))
    starts = F.concat(F.array(F.lit(0)), F.transform("hit_spans", lambda s: s["end_byte"]))
    kept = F.array_join(F.zip_with(starts, ends, lambda a, b: F.decode(F.substring(raw, a + 1, b - a), "UTF-8")), "")
    text = F.when(F.size("hit_spans") > 0, kept).otherwise(column(text_col))
    return found.filter(hit <= max_share * F.col("n_words")).withColumn(text_col, text).select(*(column(c) for c in docs.columns))
