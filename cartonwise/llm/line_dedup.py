"""Line deduplication: passages that stand in several documents stay only in the first.

1. Chunks. Every text is cut into chunks before lines that their own hash selects, so a copied passage is cut
   alike wherever it stands. Equal chunks are looked into once, however many copies there are.
2. Runs. A passage seldom begins and ends where a chunk does. So the pairs of neighbouring lines in all
   different chunks are looked up, and so is every line that is a passage by itself: a copied passage is
   found from its first line to its last. A chunk has the line after it too, so that no pair is cut.
3. Bytes. Up to here lines are compared by a hash. Those found are then compared byte by byte.
4. Weight. A run of repeated lines with few words, such as closing braces or short answers, is no passage
   and stays. Blank lines are passed over; they go with the lines around them.

Everything is a built-in SQL function, and the work grows with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartonwise.checkpoints import materialize
from cartonwise.llm.arrays import column, without
from cartonwise.llm.sieve import sieved

#: One line in so many begins a chunk.
CHUNK_LINES = 4


def _chunks(docs: DataFrame, text: Column, min_lines: int) -> DataFrame:
    """The chunks of all texts: ``hashes``, ``words`` and places (``at``) of their lines that are not blank.

    ``start`` counts such lines before the chunk. The last ``min_lines - 1`` lines begin the next chunk, too;
    ``own`` is the number of the others.
    """
    def line(x, i):
        bare = F.btrim(x, F.lit(" \t\r"))
        words = F.length(bare) - F.length(F.replace(bare, F.lit(" "))) + 1
        return F.struct(i.alias("at"), words.alias("words"), F.xxhash64(x).alias("hash"), (bare != "").alias("filled"))

    def chunk(filled, start, end):
        lines = F.slice(filled, start + 1, end - start + min_lines - 1)
        return F.struct(start.alias("start"), (end - start).alias("own"), *(lines[c].alias(name) for c, name in (("hash", "hashes"), ("words", "words"), ("at", "at"))))

    def cut(filled):
        starts = F.filter(F.transform(filled, lambda x, i: F.when((i == 0) | (F.pmod(x["hash"], F.lit(CHUNK_LINES)) == 0), i)), lambda i: i.isNotNull())
        # As the variables of transformations, lines and starts are computed once per text, not once per chunk.
        return F.transform(F.array(starts), lambda s: F.zip_with(
            s, F.concat(F.slice(s, 2, F.size(s)), F.array(F.size(filled))), lambda a, b: chunk(filled, a, b)))[0]

    filled = F.filter(F.transform(F.split(text, "\n", -1), line), lambda x: x["filled"])
    chunks = docs.withColumn("_chunks", F.transform(F.array(filled), cut)[0])
    # Exploding the bare column would add a filter on its size below, which computes all chunks once more.
    return chunks.select("_id", "_print", F.explode(F.when(F.size("_chunks") > 0, F.col("_chunks"))).alias("c")).select("_id", "_print", "c.*")


def _runs(min_lines: int, min_words: int) -> Column:
    """Each shortest run in a chunk that can be a repetition: the hashes of its lines, from ``low`` to ``high``."""
    def run(first, size):
        return F.struct(F.array(*(F.col("hashes")[first + k] for k in range(size))).alias("run"), first.alias("low"), (first + size).alias("high"))

    several = F.least(F.col("own"), F.size("hashes") - (min_lines - 1))
    long = F.filter(F.transform("words", lambda n, i: F.when((n >= min_words) & (i < F.col("own")), i)), lambda i: i.isNotNull())
    return F.concat(F.when(several > 0, F.transform(F.sequence(F.lit(0), several - 1), lambda k: run(k, min_lines))).otherwise(F.array()),
                    F.transform(long, lambda k: run(k, 1)))


def _ambiguous(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Those hashes of ``wanted`` that lines of different bytes have."""
    lines = texts.select(F.explode(F.split("_text", "\n", -1)).alias("line")).select(F.xxhash64("line").alias("hash"), "line")
    return sieved(lines, "hash", wanted, "hash").groupBy("hash").agg(F.min("line").alias("least"), F.max("line").alias("most")).filter(
        "least != most").select("hash")


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = 2, min_words: int = 50) -> DataFrame:
    """``docs`` without the passages that an earlier document, or an earlier place, already has.

    A passage is a run of repeated lines with ``min_words`` words or more; lines that are not blank count as
    repeated together with ``min_lines - 1`` neighbours, or alone if they have as many words. It stays
    where it occurs first: in the document with the smallest id. Adds ``n_lines`` and ``n_removed``
    (lines); columns of these names are replaced. A null text stays null. Rows that repeat both id and
    text get the same result; rows without an id come after all others, in the order of a hash of their text.
    Different lines that share a 64-bit hash all stay.
    """
    names = {"n_lines", "n_removed"}
    source = docs.select(*(column(c) for c in without(docs, names)))
    keyed = source.select(column(id_col).alias("_id"), column(text_col).alias("_text"), F.xxhash64(column(text_col)).alias("_print"))
    chunks = materialize(_chunks(keyed, F.col("_text"), min_lines))
    place = [F.col("_id").isNull().alias("unnamed"), F.col("_id").alias("id"), F.col("_print").alias("print"), F.col("start")]
    different = chunks.groupBy("hashes").agg(F.count("*").alias("copies"), F.min(F.struct(*place, "own", "words")).alias("c"))
    runs = different.select("hashes", "copies", "c.*").withColumn("r", F.explode(_runs(min_lines, min_words))).select("*", "r.*")
    first = F.struct("unnamed", "id", "print", (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high")).alias("end"))
    repeated = runs.groupBy("run").agg(F.sum("copies").alias("copies"), F.min(first).alias("first")).filter("copies > 1").select("run", "first")
    found = chunks.join(runs.select("hashes", "run", "low", "high").join(repeated, "run").drop("run"), "hashes")

    # Where a run overlaps its own first occurrence, only what goes beyond that is a repetition.
    same = F.col("_id").eqNullSafe(F.col("first.id")) & (F.col("_print") == F.col("first.print"))
    begin = F.when(same, F.greatest(F.col("low"), F.col("first.end") - F.col("start"))).otherwise(F.col("low"))
    doc = ["_id", "_print"]
    lines = found.withColumn("from", begin).filter("from < high").withColumn("k", F.explode(F.sequence(F.col("from"), F.col("high") - 1)))
    lines = materialize(lines.select(*doc, (F.col("start") + F.col("k")).alias("place"), *(
        F.col(c)[F.col("k")].alias(name) for c, name in (("at", "at"), ("words", "words"), ("hashes", "hash")))).distinct())
    lines = lines.join(_ambiguous(keyed, lines), "hash", "left_anti")
    # Lines that follow each other have the same distance from their number among the repeated ones.
    group = F.col("place") - F.row_number().over(Window.partitionBy(*doc).orderBy("place"))
    passages = lines.withColumn("_group", group).groupBy(*doc, "_group").agg(
        F.min("at").alias("start"), (F.max("at") + 1).alias("end"), F.sum("words").alias("words"))
    removed = passages.filter(F.col("words") >= min_words).groupBy(*doc).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_removed"))

    text = column(text_col)
    keys = source.withColumns({"_own_id": column(id_col), "_own_print": F.xxhash64(text)})
    joined = keys.join(removed, F.col("_own_id").eqNullSafe(F.col("_id")) & (F.col("_own_print") == F.col("_print")), "left")
    size = F.when(text.isNull(), 0).otherwise(F.length(text) - F.length(F.translate(text, "\n", "")) + 1).cast("long")
    gone = F.aggregate("_removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    # For every line whether it stays: those up to each passage do, the passage's do not.
    begins = F.concat(F.array(F.lit(0)), F.transform("_removed", lambda r: r["end"]))
    stays = F.flatten(F.zip_with(begins, F.concat("_removed", F.array(F.struct(F.col("n_lines").cast("int").alias("start"), F.col("n_lines").cast("int").alias("end")))),
                                 lambda b, r: F.concat(F.array_repeat(F.lit(True), r["start"] - b), F.array_repeat(F.lit(False), r["end"] - r["start"]))))
    # As the variable of a transformation, the split text and the marks are computed once per row.
    both = F.array(F.struct(F.split(text, "\n", -1).alias("lines"), stays.alias("stays")))
    kept = F.transform(both, lambda own: F.array_join(F.filter(own["lines"], lambda _, i: own["stays"][i]), "\n"))[0]
    out = joined.withColumn("n_lines", size).withColumn("n_removed", F.coalesce(gone, F.lit(0)))
    out = out.withColumn(text_col, F.when(F.col("_removed").isNull(), text).otherwise(kept))
    return out.select(*(column(c) for c in source.columns), "n_lines", "n_removed")
