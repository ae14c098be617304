"""Choosing documents that resemble a target collection, by importance resampling over hashed n-grams.

Texts are reduced to words with single spaces between them, so that one pattern
finds every n-gram where it lies: overlapping matches that start and end at a
word's edge.  Each n-gram's checksum names its bucket.  A bucket's gain compares
how common it is in the target and in the documents; a document's weight is the
sum of its gains.  Weights with Gumbel noise, of which the largest are taken,
draw without replacement in proportion to the documents' likelihood ratios.
"""

from __future__ import annotations

import math
from binascii import crc32

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.llm.columns import with_columns
from vaultmart.sources.tables import new_work_dir

#: Bytes of a text as words need them: A-Z in lower case, ASCII other than letters and digits as spaces.
FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def folded(text: str | None) -> bytes:
    """The words of a text in UTF-8 with single spaces between them; nothing for null."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").translate(FOLDED).split())


def ngram_pattern(words: int) -> regex.Pattern:
    """Matches runs of so many words, in text with single spaces, from edge to edge."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (words - 1))


def with_buckets(docs: DataFrame, text: str, shortest: int, longest: int, buckets: int) -> DataFrame:
    """``docs`` without the text but with its n-grams' buckets (``grams``) and its number of words (``n_words``)."""

    def make():
        patterns = [ngram_pattern(n) for n in range(shortest, longest + 1)]

        def work(texts):
            plain = [folded(t) for t in texts]
            grams = [[crc32(m[0]) % buckets for p in patterns for m in p.finditer(t, overlapped=True)] for t in plain]
            return grams, [t.count(b" ") + 1 if t else 0 for t in plain]

        return work

    return with_columns(docs, [text], make, "grams array<int>, n_words bigint", keep=[c for c in docs.columns if c != text])


def bucket_counts(grams: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all rows."""
    counts = np.zeros(buckets)
    for bucket, n in grams.select(F.explode("grams").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares of the target and of the source, rounded down."""
    size = len(source)
    all_source, all_target = source.sum() + size, target.sum() + size
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source, target)])


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise that depends only on the seed and the key, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even)))


def ranked(rows: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """``rows`` with their place in the order, from 1, as column ``place``.

    Ranges of the order are sorted and stored apart; the places before each come
    from a table with one row per range.
    """
    local = F.monotonically_increasing_id()  # the range's number, then the row's place in it, in 33 bits
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", local).write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder).withColumn("range", F.shiftright("place", 33))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("range").agg(F.max(within).alias("size"))
    starts = starts.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return stored.join(F.broadcast(starts), "range").withColumn("place", F.col("start") + within).drop("range", "start")


def resample(
    docs: DataFrame, target: DataFrame, percent: int, seed: int, key: str = "doc_id", text: str = "text",
    shortest: int = 1, longest: int = 2, buckets: int = 10_000, least_words: int = 20,
) -> DataFrame:
    """(key, n_features, weight, score, rank) of every document; ``rank`` is null unless it is drawn.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred
    are drawn (rounded down): those with the highest scores, ties to the smaller
    key, null keys first.  Features are runs of ``shortest`` to ``longest``
    words.  Null and empty texts have none and weigh 0; repeated rows count and
    are ranked each.  ``target`` has a column of the same name as ``text``.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "resampling")
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    with_buckets(docs, "text", shortest, longest, buckets).write.parquet(f"{folder}/grams")
    grams = spark.read.parquet(f"{folder}/grams")
    wanted = with_buckets(target.select(F.col(text).alias("text")), "text", shortest, longest, buckets)
    gains = bucket_gains(bucket_counts(grams, buckets), bucket_counts(wanted, buckets))

    weigh = lambda: lambda found: ([len(g) for g in found], [int(gains[g].sum()) if len(g) else 0 for g in found])
    scored = with_columns(grams, ["grams"], weigh, "n_features bigint, weight bigint", keep=["key", "n_words"])
    scored = scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("key"), seed))
    scored = scored.withColumn("eligible", F.col("n_words") >= least_words).drop("n_words")
    scored.write.parquet(f"{folder}/scores")

    scored = spark.read.parquet(f"{folder}/scores")
    drawn = scored.where("eligible").count() * percent // 100
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_first("key")]
    rank = F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    return ranked(scored, order, f"{folder}/places").select(F.col("key").alias(key), "n_features", "weight", "score", rank)
