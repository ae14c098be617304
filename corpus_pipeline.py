"""Cleaning a corpus for training: the stages in order, and a function that runs them all.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.llm import decontaminate, language, lines, pieces, simhash
from vaultmart.llm.queries import table, tokenizer_file
from vaultmart.sources.tables import new_work_dir

#: Least probability of a document's language.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that fit no language well; fills in missing languages."""
    model = language.fit(docs, tokenizer_file("piece_bpe_32k.model"))
    found = language.identify(docs, model, language="_language", score="_score")
    kept = found.where((F.col("_language") != language.UNDETERMINED) & (F.col("_score") >= LEAST_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "_language")).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that three or more documents share out of all but one of them; documents with nothing left go."""
    found = lines.without_shared_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def with_identity(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_row`` that only rows with the same id and text share; rows without an id come last."""
    text = [F.xxhash64("text").alias("low"), F.xxhash64(F.lit("text"), "text").alias("high")]
    return docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *text))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the smallest id, or any if none has an id.

    Documents that share an id, or have none, are told apart by their texts.
    """
    docs = with_identity(docs)
    groups = simhash.near_duplicates(docs, key="_row")
    first = groups.where(F.col("_row") == F.col("component_id")).select("_row").distinct()
    return docs.join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark, and no others that share their id."""
    docs = with_identity(docs)
    held = decontaminate.find_passages(docs, table(spark, sf_dir, "benchmark"), key="_row").select("_row").distinct()
    return docs.join(held, "_row", "left_anti").drop("_row")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, token_ids) of every document."""
    found = pieces.encode_texts(docs.select("doc_id", "lang", "source", "text"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "lang", "source", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
