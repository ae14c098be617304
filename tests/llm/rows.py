"""Small document rows for the tests; all texts are made up for them."""

from __future__ import annotations

SENTENCES = [
    "The river runs past the old mill and the quiet houses.",
    "Nobody in the village had ever seen such a heavy winter.",
    "She counted the lanterns along the harbour wall twice.",
    "A good map is worth more than a fast horse in the hills.",
    "They baked bread before sunrise and sold it by noon.",
]


def text(*numbers: int) -> str:
    return "\n".join(SENTENCES[n] for n in numbers)


#: Nulls, empty and very long texts, repeated rows and ids, odd white space and signs.
DOCUMENTS = [
    (1, text(0, 1, 2)), (2, text(0, 3)), (3, "  " + text(0).upper() + "\t\n" + text(4)), (4, text(0, 0, 1)),
    (4, text(0, 0, 1)), (5, None), (6, ""), (7, "\n\n"), (8, "word " * 5000), (9, text(1, 2, 3, 4) * 300),
    (None, text(2, 3)), (None, None), (10, "Ünï çödé ÉÀ 中文 😀   x²3_a\x1cb!\x1c! it's 'sup"), (11, text(1, 2, 3, 4)),
    (12, text(1, 2, 3, 4) + " "), (13, "one"), (14, "one two"), (15, text(0) + "\r\n" + text(3)), (-3, "a" * 3000),
]


def documents(spark, rows=None):
    """The rows with an extra column whose name also occurs within the operators."""
    schema = "doc_id bigint, text string, lang string, score double, value string, count bigint"
    rows = DOCUMENTS if rows is None else rows
    return spark.createDataFrame([(i, t, None, 0.5, "x", 1) for i, t in rows], schema)
