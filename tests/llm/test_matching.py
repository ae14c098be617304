"""Benchmark passages and paragraph fingerprints.  The passages are made up for the tests."""

from itertools import combinations

import numpy as np

from tests.llm.rows import DOCUMENTS, documents, text
from vaultmart.llm import multiset_hash as prints
from vaultmart.llm.decontaminate import PassageIndex, find_passages

PASSAGE = "seven grey herons waited on the frozen lake while the last ferry turned slowly towards the distant northern shore"


def test_passages(spark):
    words = PASSAGE.split()
    changed = " ".join("other" if n in (4, 11) else w for n, w in enumerate(words))
    rows = [(1, f"Before. {PASSAGE.upper()}! After."), (2, changed), (3, " ".join(words[:6])), (4, " ".join(reversed(words))), (5, "x " * 9000 + PASSAGE), (6, "tiny item"), *((100 + (i or 0), t) for i, t in DOCUMENTS)]
    benchmark = spark.createDataFrame([(7, PASSAGE), (8, None), (9, ""), (10, "Tiny, item")], "item_id bigint, text string")
    for slice_words in (1_000_000, 10):
        found = find_passages(documents(spark, rows), benchmark, slice_words=slice_words).collect()
        assert sorted((r.doc_id, r.item_id, r.n_words - r.n_equal) for r in found) == [(1, 7, 0), (2, 7, 2), (5, 7, 0), (6, 10, 0)]
    assert find_passages(documents(spark, []), benchmark).count() == 0
    assert find_passages(documents(spark), benchmark.where("false")).count() == 0


def test_changed_words_anywhere():
    for length in (*range(1, 17), 20):
        item = [f"w{n}" for n in range(length)]
        find = PassageIndex([(1, " ".join(item))]).find
        for changed in combinations(range(length), length // 5):
            words = ["other" if n in changed else w for n, w in enumerate(item)]
            assert find(" ".join(words)) == [(1, length, length - len(changed), (length - len(changed)) / length)], changed
        if length < 13:
            changed = length // 5 + 1
            assert not find(" ".join(["other"] * changed + item[changed:]))


def test_every_fifth_word_changed():
    item = [f"w{n}" for n in range(60)]
    find = PassageIndex([(1, " ".join(item))]).find
    for first in range(5):
        words = ["other" if n % 5 == first else w for n, w in enumerate(item)]
        assert find(" ".join(words)) == [(1, 60, 48, 0.8)]
    assert find(" ".join(item[20:31])) == [] and find("a " + " ".join(item[20:31]) + " b") == [(1, 13, 11, 11 / 60)]


def test_paragraphs_add_up():
    one, two, both = (prints.fingerprint(text(*n)) for n in ((0, 1), (2, 3), (2, 0, 3, 1)))
    assert (prints.insert(one, two) == both).all() and (prints.delete(both, two) == one).all()
    assert not np.array_equal(prints.fingerprint(text(0, 0)), prints.fingerprint(text(0)))
    assert prints.likeness(one, one) == 1.0 and prints.likeness(both, one) > prints.likeness(two, one)


def test_likeness_follows_the_shared_phrases():
    """Against the exact share of phrases, also in very repetitive texts and in texts without Western punctuation."""
    sentence = lambda n: f"number {n} of many phrases, each with its own {n * n} words. "
    japanese = lambda n: f"第{n}番目の文はここで終わる。"
    wordy = lambda n: f"w{n} " * 50
    for part in (sentence, japanese, wordy):
        whole = "".join(map(part, range(400)))
        for shared in (0, 100, 200, 300):
            other = "".join(part(n if n < shared else n + 1000) for n in range(400))
            assert abs(prints.likeness(prints.fingerprint(whole), prints.fingerprint(other)) - shared / 400) < 0.25, (part(1), shared)
    often = "again and again. " * 40_000
    half = often[: len(often) // 2] + "something else. " * 20_000
    assert prints.likeness(prints.fingerprint(often), prints.fingerprint(half)) > 0.5


def test_fingerprint_columns(spark):
    found = prints.with_fingerprints(documents(spark).selectExpr("*", "text as again"), {"a": "text", "b": "again"})
    rows = prints.with_likeness(found, {"like": ("a", "b")}).collect()
    assert len(rows) == len(DOCUMENTS) and all(r.a == r.b and r.like == 1.0 for r in rows)
