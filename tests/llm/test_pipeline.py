"""The cleaning pipeline from end to end on small tables.  All texts are made up for the test."""

import random

import pytest
import sentencepiece

import corpus_pipeline
from vaultmart.llm.queries import tokenizer_file

ENGLISH = "the river runs past an old mill and many quiet houses while people walk slowly home from work".split()
GERMAN = "der alte fluss fließt langsam durch ein kleines dorf und viele menschen gehen abends nach hause".split()
NOTICE = "This notice stands at the end of many documents."
PASSAGE = "seven grey herons waited on the frozen lake while the last ferry turned slowly towards the distant northern shore"
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def story(words: list[str], seed: int) -> str:
    return " ".join(random.Random(seed).choices(words, k=60)) + "."


def run(spark, folder, documents) -> list:
    spark.createDataFrame([(i, t, lang, None, len(t or "")) for i, t, lang in documents], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_each_stage_takes_effect(spark, tmp_path):
    clean = [(i, story(GERMAN if i % 2 else ENGLISH, i), "de" if i % 2 else "en") for i in range(10, 30)]
    noticed = [(i, f"{story(ENGLISH, i)}\n{NOTICE}", "en") for i in range(30, 34)]
    odd = [
        (40, None, "en"), (41, "", "en"), (42, "12345 !?", "en"),  # without letters
        (50, clean[0][1], "en"), (51, clean[1][1] + " ", None), (12, clean[2][1], "en"),  # copies, and a repeated row
        (60, f"{story(ENGLISH, 60)} {PASSAGE} {story(ENGLISH, 61)}", "en"),  # a passage of the benchmark
        (70, story(GERMAN, 70), None), (71, story(ENGLISH, 71) * 400, "en"),  # no language given; a long text
    ]
    rows = run(spark, tmp_path, clean + noticed + odd)
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    assert sorted(found) == [*range(10, 34), 70, 71]
    assert found[70].lang == "de"
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    texts = {i: t for i, t, _ in clean + noticed + odd} | {i: t.split("\n")[0] for i, t, _ in noticed[:-1]}
    for i, row in found.items():
        assert list(row.token_ids) == library.encode(texts[i]) and row.n_tokens == len(row.token_ids)


def test_documents_without_an_own_id(spark, tmp_path):
    texts = [story(ENGLISH, seed) for seed in range(100, 112)]
    leak = f"{story(ENGLISH, 60)} {PASSAGE} {story(ENGLISH, 61)}"
    documents = [(None, t, "en") for t in [*texts[:6], texts[0], leak]]  # a copy and a leak among them
    documents += [(7, t, "en") for t in [*texts[6:9], texts[6], leak + " again"]]
    documents += [(8, texts[1], "en"), (9, texts[9], "en")]  # a copy with an id is kept before one without
    kept = run(spark, tmp_path, documents)
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    expected = [(None, texts[n]) for n in (0, 2, 3, 4, 5)] + [(7, texts[n]) for n in (6, 7, 8)] + [(8, texts[1]), (9, texts[9])]
    order = lambda rows: sorted(rows, key=str)
    assert order((r.doc_id, list(r.token_ids)) for r in kept) == order((i, library.encode(t)) for i, t in expected)


@pytest.mark.parametrize("documents", [[], [(1, None, None), (None, "", None)]])
def test_nothing_to_keep(spark, tmp_path, documents):
    assert run(spark, tmp_path, documents) == []
