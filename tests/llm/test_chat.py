"""Chat logs folded and rendered, against a plain loop over the events; all chat turns are made up for these tests."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from vaultmart.llm import chat

PARTS = ["", "Hello", " there", "\n", "<", "[", "\\", "$1", "<|im_end|", "|>", "<|im_end|>", "</s>", "[INST]", "s>", "/", "\u2060", "INST]", "é中😀", "<|im_sep|>"]
SCHEMA = "conversation bigint, sequence bigint, message string, role string, kind string, text string, score double"


def fold(events):
    """The final (role, text) pairs of each conversation."""
    logs = defaultdict(dict)
    for conversation, _, message, role, kind, text, _ in sorted(events, key=lambda e: e[1]):
        held = logs[conversation].setdefault(message, [None, ""])
        held[0] = role if held[0] is None else held[0]
        held[1] = (held[1] if kind == "delta" else "") + (text or "")
    return {c: [(r or "", t) for r, t in m.values()] for c, m in logs.items()}


def check(spark, events):
    written = chat.render(chat.reconstruct(spark.createDataFrame(events, SCHEMA)))
    assert written.columns == ["conversation", "segments"]
    text = chat.training_text(F.col("segments"))
    rows = written.select("conversation", text.alias("text"), chat.read_turns(text).alias("turns"), chat.loss_text(F.col("segments")).alias("loss")).collect()
    expected = fold(events)
    assert {r.conversation: [tuple(t) for t in r.turns] for r in rows} == expected and len(rows) == len(expected)
    for r in rows:
        turns = expected[r.conversation]
        assert r.loss == "".join(t for role, t in turns if role == "assistant")
        assert r.text.count(chat.START) == r.text.count(chat.MIDDLE) == r.text.count(chat.END) == len(turns)
        assert not any(c in r.text for c in set(chat.CONTROL) - {chat.START, chat.MIDDLE, chat.END})


def test_random_logs(spark):
    pick = random.Random(4)
    text = lambda: pick.choice([None, "".join(pick.choices(PARTS, k=pick.randint(0, 6)))])
    events, sequence = [], 0
    for conversation in [*range(40), None]:
        for _ in range(pick.randint(1, 30)):
            sequence += 1
            message = pick.choice(["b", "a", "c", None])
            kind = pick.choice(["delta", "delta", "delta", "edit", "regenerate"])
            events.append((conversation, sequence, message, pick.choice(["user", "assistant", None, "<|im_sep|>\n"]), kind, text(), 0.5))
    pick.shuffle(events)
    check(spark, events)


def test_long_conversation(spark):
    events = [(1, n, str(n // 3), "assistant", "delta", f"piece {n} </s>", None) for n in range(30_000)]
    check(spark, events)


def test_empty_log(spark):
    check(spark, [])
