"""One query per operator over a folder of Parquet tables, each returning a digest of the operator's whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.llm import decontaminate, html_text, language, lines, pieces, pii, resampling, simhash, token_files, warc, whitening
from vaultmart.sources.tables import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): the language of every document.

    A fifth of the documents, by checksum of the id, is held out from fitting.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    model = language.fit(docs.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to), read back from seekable archives of all pages."""
    folder = new_work_dir(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), f"{folder}/plain")
    warc.normalise(spark, f"{folder}/plain", folder)
    found = warc.read_archives(spark, f"{folder}/archives")
    number = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).try_cast("bigint")
    revisit = F.col("type") == "revisit"
    return found.select(
        number(F.col("record_id")).alias("page_id"),
        F.when(revisit, F.col("payload_length")).otherwise(F.octet_length("payload")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        number(F.col("refers_to")).alias("refers_to"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, fingerprint, component_id): the near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every document encoded to piece ids and decoded again."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = pieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"), decoded="decoded")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return found.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), sha256(ids).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, item_id, n_words, n_equal, item_share): every benchmark passage that a document holds."""
    docs, benchmark = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    return decontaminate.find_passages(docs.select("doc_id", "text"), benchmark)


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256): every document without the lines that others share."""
    found = lines.without_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, scores): personal data in every document.

    The counts and ``base_sha256`` cover the four basic kinds; ``spans`` and
    ``scores`` cover all.
    """
    found = pii.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    base = ("email", "ip", "card", "phone")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of_kind(k)).cast("bigint").alias(f"n_{k}") for k in base],
        sha256(pii.span_list(of_kind(*base))).alias("base_sha256"), pii.span_list(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): every document's ids, read back from bit-packed files."""
    folder = new_work_dir(spark, "tokens")
    token_files.write_token_files(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error, wide_deviation), a row per component.

    ``deviation`` is null where it does not fit a long; ``wide_deviation`` always holds it.
    """
    vectors = table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", whitening.on_grid(F.col("embedding"), steps=64, offset=1_000_000).alias("x"))
    found, model = whitening.whiten(vectors, components=32)
    n, shares, error = (model.n, model.explained, model.identity_error) if model else (0, [], 0.0)
    rows = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"), "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), "at").alias("explained"),
        F.lit(error).alias("identity_error"), F.col("deviation").alias("wide_deviation"),
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_features, weight, score, rank): a tenth of the documents, drawn by likeness to the benchmark's words."""
    docs, benchmark = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    return resampling.resample(docs, benchmark, percent=10, seed=2024, shortest=1, longest=1, buckets=10_000, least_words=20)
