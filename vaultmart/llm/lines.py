"""Dropping lines that many documents share, as per-document bitmaps.

Lines are hashed and dealt by ranges of the hash, sorted within by document and
position, so that the occurrences of a line pass by in order and the first of
each document is seen as it comes.  A line found in a large share of all
documents is spread over several slices, whose few first documents are then put
together.  What comes out is small: for each document the positions to drop, as
63-bit words of a bitmap without the words that drop nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.llm.arrays import once
from vaultmart.llm.columns import unused_name
from vaultmart.sources.tables import new_work_dir

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Slices that the occurrences of one line are spread over.
SLICES = 16
WORD_BITS = 63


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What two lines must share to be the same: no outer ASCII white space, A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def shared_lines(docs: DataFrame, key: str, text: str, least_length: int, least_documents: int) -> DataFrame:
    """(document, row, position) of each line to drop.

    ``row`` tells apart rows that share a document id but not the text.
    """
    # Whole texts are hashed before they are cut, which else would be done again for each line.
    whole = docs.select(F.col(key).alias("document"), F.xxhash64(text).alias("row"), F.col(text).alias("text"))
    lines = whole.select("document", "row", F.posexplode(text_lines(F.col("text"))).alias("position", "line"))
    # Trimming and lower-casing by character never lengthen a line, so short ones need no key.
    keyed = lines.where(F.char_length("line") >= least_length).withColumn("line", line_key(F.col("line")))
    # Stored, since the ranges, the shared lines and their places are all found from the hashes.
    stored = new_work_dir(docs.sparkSession, "line-hashes")
    keyed.where(F.char_length("line") >= least_length).select(
        F.xxhash64("line").alias("low"), F.xxhash64(F.lit("line"), "line").alias("high"), "document", "row", "position"
    ).write.parquet(stored)
    hashed = docs.sparkSession.read.parquet(stored)
    slices = hashed.select("low", "high", "document", "position", F.pmod(F.xxhash64("document"), F.lit(SLICES)).alias("slice"))
    line, spread = ["low", "high"], ["low", "high", "slice"]
    order = Window.partitionBy(*spread).orderBy(F.col("document").desc_nulls_last(), "position")
    firsts = (
        slices.repartitionByRange(*spread)
        .withColumn("before", F.lag(F.struct("document")).over(order))
        .where(F.col("before").isNull() | ~F.col("before.document").eqNullSafe(F.col("document")))
    )
    repeated = (
        firsts.groupBy(*line)
        .agg(F.count("*").alias("documents"), F.max("document").alias("kept"))
        .where(F.col("documents") >= least_documents)
    )
    return hashed.join(repeated, line).where(~F.col("document").eqNullSafe(F.col("kept"))).select("document", "row", "position")


def drop_bitmaps(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_length: int = 20, least_documents: int = 3
) -> DataFrame:
    """(document, row, dropped): for each document that loses lines, a bitmap of their positions.

    Lines whose key has at least ``least_length`` characters and is found in at
    least ``least_documents`` documents are dropped everywhere but in the
    document with the largest id.  ``dropped`` maps a word's number to its bits;
    bit b of word w stands for line 63 w + b, and absent words keep all.
    Documents with a null id count as one document.
    """
    word, bit = F.floor(F.col("position") / WORD_BITS), F.col("position") % WORD_BITS
    words = (
        shared_lines(docs, key, text, least_length, least_documents)
        .groupBy("document", "row", word.cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(position % 63 as int))")).alias("bits"))
    )
    return words.groupBy("document", "row").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def bitmap_words(dropped: Column) -> Column:
    """A bitmap's words in order, from word 0 to the last that drops a line."""

    def fill(entries: Column) -> Column:
        before = F.concat(F.array(F.lit(-1)), F.transform(entries, lambda e: e["key"]))
        zeros = lambda entry, last: F.array_repeat(F.lit(0).cast("bigint"), entry["key"] - last - 1)
        filled = lambda entry, last: F.when(entry.isNotNull(), F.concat(zeros(entry, last), F.array(entry["value"])))
        return F.flatten(F.filter(F.zip_with(entries, before, filled), lambda words: words.isNotNull()))

    return once(F.array_sort(F.map_entries(dropped)), fill)


def kept_lines(lines: Column, dropped: Column) -> Column:
    """The lines that a bitmap keeps."""

    def keep(both: Column) -> Column:
        bits = lambda i: F.coalesce(F.get(both["words"], F.floor(i / WORD_BITS).cast("int")), F.lit(0).cast("bigint"))
        return F.filter(both["lines"], lambda _, i: F.getbit(bits(i), i % WORD_BITS) == 0)

    return once(F.struct(lines.alias("lines"), bitmap_words(dropped).alias("words")), keep)


def without_shared_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_length: int = 20, least_documents: int = 3
) -> DataFrame:
    """``docs`` with shared lines taken out of the text, and columns ``n_lines`` (before) and ``n_dropped``.

    Every row stays; a text whose lines all go becomes empty, and a null text
    counts as one empty line.
    """
    document, row, dropped, kept = (unused_name(docs, name) for name in ("document", "row", "dropped", "kept"))
    bitmaps = drop_bitmaps(docs, key, text, least_length, least_documents).withColumnsRenamed(
        {"document": document, "row": row, "dropped": dropped}
    )
    mine = docs[key].eqNullSafe(bitmaps[document]) & (F.xxhash64(docs[text]) == bitmaps[row])
    lines = text_lines(F.col(text))
    left = F.when(F.col(dropped).isNull(), lines).otherwise(kept_lines(lines, F.col(dropped)))
    n_lines = F.size(lines).cast("bigint")
    made = docs.join(bitmaps, mine, "left").withColumn(kept, left)
    made = made.withColumns({"n_lines": n_lines, "n_dropped": n_lines - F.size(kept)})
    return made.withColumn(text, F.array_join(kept, "\n")).drop(document, row, dropped, kept)
