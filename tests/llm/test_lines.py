"""Shared lines against a plain loop over all lines."""

import random
from collections import Counter, defaultdict

from tests.llm.rows import DOCUMENTS, documents
from vaultmart.llm.lines import without_shared_lines


def expected(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(lower)
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = Counter()
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = []
        for line in lines:
            own = holders[key(line)]
            last = max((x for x in own if x is not None), default=None)
            if len(key(line)) < 20 or len(own) < 3 or i == last:
                kept.append(line)
        out[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return out


def found(spark, rows):
    result = without_shared_lines(documents(spark, rows))
    assert result.columns == [*documents(spark, []).columns, "n_lines", "n_dropped"]
    return Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in result.collect())


def test_odd_rows(spark):
    assert found(spark, DOCUMENTS) == expected(DOCUMENTS)


def test_random_rows(spark):
    pick = random.Random(3)
    lines = [f"line number {n} of the common stock" for n in range(30)] + ["short", "", "É" * 20, "é" * 20]
    rows = [(n, "\n".join(pick.choice(lines) for _ in range(pick.randint(1, 150)))) for n in range(60)]
    assert found(spark, rows) == expected(rows)


def test_few_shared_lines_far_apart(spark):
    shared = [f"shared line {n} of three documents" for n in range(3)]
    long = [f"own line {n} of the long document" for n in range(9000)]
    long[130:130], long[4000:4000], long[8999:8999] = ([s] for s in shared)
    rows = [(1, "\n".join(long)), (2, "\n".join(shared)), (3, "\n".join(shared))]
    assert found(spark, rows) == expected(rows)


def test_columns_with_names_of_its_own(spark):
    docs = documents(spark, DOCUMENTS[:4]).withColumnsRenamed({"lang": "Document", "value": "kept", "count": "_kept"})
    result = without_shared_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {(r.kept, r["_kept"]) for r in result.collect()} == {("x", 1)}


def test_empty_table(spark):
    assert found(spark, []) == Counter()
