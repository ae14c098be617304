"""Language identification: held-out accuracy and the forward sum against listing all segmentations."""

import math
import os

import numpy as np

from tests.conftest import data_root
from tests.llm.rows import documents
from vaultmart.llm import language

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def all_paths(word, table):
    if not word:
        return 1.0
    return sum(p * all_paths(word[len(piece) :], table) for piece, p in table.items() if word.startswith(piece))


def test_forward_sums_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba", "bb"]
    chances = np.random.default_rng(0).random((6, 2))
    scorer = language.WordScorer(pieces, chances)
    words = ["a", "abab", "bbaab", "abababba", "c", "xab"]
    found = scorer.log_probabilities(words)
    for word, row in zip(words, found):
        for column in range(2):
            table = dict(zip(pieces, chances[:, column])) | {"c": language.FLOOR, "x": language.FLOOR}  # outside the vocabulary
            assert math.isclose(row[column], math.log(all_paths(word, table) * language.SCALE ** len(word)), abs_tol=1e-9)


def test_expected_counts_add_up_to_the_letters():
    pieces = ["a", "b", "ab", "ba", "aba"]
    scorer = language.WordScorer(pieces, np.full((5, 1), 0.2))
    used = scorer.expected_counts(["ab", "babab"], np.array([[3.0], [2.0]]))
    assert math.isclose(sum(u * len(p) for u, p in zip(used[:, 0], pieces)), 3 * 2 + 2 * 5)


def test_a_rare_letter_leaves_the_rest_of_its_word(spark):
    labelled = spark.createDataFrame([("川の水は静かに流れて家々のそばを通る" * 3, "ja"), ("the river runs past the quiet houses", "en"), ("der fluss fließt", "de")], "text string, lang string")
    model = language.fit(labelled, VOCABULARY)
    text = "川の水は静かに流れて家々のそば\U00020000を通る川の水は静かに流れて"
    for found in language.identify(spark.createDataFrame([(text,), (text.replace("\U00020000", ""),)], "text string"), model).collect():
        assert found.lang_pred == "ja" and found.score > 0.99


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")
    held_out = docs.doc_id % 5 == 0
    model = language.fit(docs.where(~held_out), VOCABULARY, sample_documents=60)
    found = language.identify(docs.where(held_out), model).select("lang", "lang_pred", "score").collect()
    assert len(found) == 200
    assert sum(r["lang"] == r.lang_pred for r in found) >= 195
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    docs = documents(spark)
    labelled = spark.createDataFrame([("the house and the river", "en"), ("das haus und der fluss", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    model = language.fit(labelled, VOCABULARY)
    assert model.languages == ["de", "en"]
    found = language.identify(docs, model).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, r.text or "")))
    nothing = language.fit(labelled.where("false"), VOCABULARY)
    assert {(r.lang_pred, r.score) for r in language.identify(docs, nothing).collect()} == {("und", 0.0)}
    assert language.identify(documents(spark, []), model).count() == 0
