"""Importance resampling against a plain version that counts words one by one."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tests.llm.rows import DOCUMENTS, documents
from vaultmart.llm import resampling
from vaultmart.llm.queries import benchmark_like_documents

TARGET = ["The river runs past the old mill", None, "", "中文 word heavy winter", "x" * 50]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def grams(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return words, [" ".join(words[a : a + n]) for n in range(1, longest + 1) for a in range(len(words) - n + 1)]


def expected(rows, target, longest, percent, least_words, seed=2024, buckets=10_000):
    bucket = lambda gram: zlib.crc32(gram.encode()) % buckets
    source = Counter(bucket(g) for _, t in rows for g in grams(t, longest)[1])
    wanted = Counter(bucket(g) for t in target for g in grams(t, longest)[1])
    s, t = sum(source.values()) + buckets, sum(wanted.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t)))
    found = []
    for i, text in rows:
        words, own = grams(text, longest)
        weight = sum(gain(bucket(g)) for g in own)
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found.append([i, len(own), weight, score, None, len(words) >= least_words])
    eligible = sorted((r for r in found if r[5]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in found)


@pytest.mark.parametrize("longest, percent, least_words", [(1, 10, 20), (3, 50, 1), (2, 100, 0)])
def test_against_plain_version(spark, longest, percent, least_words):
    rows = DOCUMENTS + [(n, " ".join(t.split()[: n % 40])) for n, (_, t) in enumerate(DOCUMENTS * 5, 100) if t]
    target = spark.createDataFrame([(t, 1) for t in TARGET], "text string, score int")
    found = resampling.resample(documents(spark, rows), target, percent, 2024, longest=longest, least_words=least_words)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == expected(rows, TARGET, longest, percent, least_words)


def test_query(spark, tmp_path):
    for name, rows in (("full", DOCUMENTS), ("empty", [])):
        documents(spark, rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(1, t) for t in TARGET if rows], "item_id int, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    found = benchmark_like_documents(spark, f"{tmp_path}/full")
    assert [kind for _, kind in found.dtypes] == ["bigint"] * 5
    assert Counter(map(tuple, found.collect())) == expected(DOCUMENTS, TARGET, 1, 10, 20)
    assert benchmark_like_documents(spark, f"{tmp_path}/empty").count() == 0
