"""Document fingerprints that add up over paragraphs.

Each paragraph is hashed to a wide vector and a document's fingerprint is the
sum of its paragraphs' vectors, lane by lane, modulo a power of two.  The order
of paragraphs does not matter, and a paragraph is added to or taken out of a
fingerprint by adding or subtracting its vector, without the rest of the text.

The first lanes hold the paragraph's own hash and tell multisets of paragraphs
apart.  The others are sums of +1 and -1 over the paragraph's phrases, so that
the cosine of two documents' lanes estimates how much of their phrases they
share.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from vaultmart.llm.columns import with_columns

#: Lanes of 64 bits, summed modulo 2**64: equality.
EXACT_LANES = 4
#: Lanes of 32 bits, summed modulo 2**32: likeness.
LIKE_LANES = 128
#: A phrase: text up to a punctuation mark of any script, or so many characters where there is none.
PHRASE = re.compile(r"[^.!?;:,|。！？；：，、．؟،؛।]{1,200}")


def _hash(text: str, seed: int) -> bytes:
    return xxhash.xxh3_128_digest(text.encode("utf-8", "surrogatepass"), seed)


def fingerprint(text: str | None) -> np.ndarray:
    """The lanes of a text, as bytes; a null text is empty, and an empty text is one empty paragraph."""
    paragraphs = (text or "").split("\n")
    exact = np.frombuffer(b"".join(_hash(p, s) for p in paragraphs for s in (1, 2)), "<u8")
    phrases = [f for p in paragraphs for f in map(str.strip, PHRASE.findall(p)) if f]
    bits = np.frombuffer(b"".join(_hash(f, 3) for f in phrases), np.uint8)
    ones = np.unpackbits(bits).reshape(-1, LIKE_LANES).sum(0, dtype=np.int64)
    like = (2 * ones - len(phrases)).astype("<i4")
    return np.concatenate([exact.reshape(-1, EXACT_LANES).sum(0, dtype="<u8").view(np.uint8), like.view(np.uint8)])


def _lanes(print_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return print_[: 8 * EXACT_LANES].view("<u8"), print_[8 * EXACT_LANES :].view("<u4")


def insert(whole: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The fingerprint of both texts' paragraphs."""
    return np.concatenate([(a + b).view(np.uint8) for a, b in zip(_lanes(whole), _lanes(part))])


def delete(whole: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The fingerprint without the paragraphs of ``part``."""
    return np.concatenate([(a - b).view(np.uint8) for a, b in zip(_lanes(whole), _lanes(part))])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases in common, from 0 to 1; 1 for equal fingerprints."""
    if np.array_equal(a, b):
        return 1.0
    x, y = (_lanes(p)[1].view("<i4").astype(float) for p in (a, b))
    size = np.sqrt((x @ x) * (y @ y))
    return float(np.clip(x @ y / size, 0.0, 1.0)) if size else 0.0


def with_fingerprints(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``df`` with a binary fingerprint column for each text column; ``texts`` maps new column to text column.

    The text columns themselves are left out.  A null text counts as empty.
    """

    def make():
        return lambda *columns: [[fingerprint(t).tobytes() for t in column] for column in columns]

    kept = [c for c in df.columns if c not in texts.values()]
    return with_columns(df, list(texts.values()), make, ", ".join(f"`{c}` binary" for c in texts), kept)


def with_likeness(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """``df`` with the likeness of pairs of fingerprint columns; ``pairs`` maps new column to the two compared."""
    inputs = list(dict.fromkeys(c for pair in pairs.values() for c in pair))

    def make():
        def work(*columns):
            prints = {c: [np.frombuffer(v, np.uint8) for v in column] for c, column in zip(inputs, columns)}
            return [list(map(likeness, prints[a], prints[b])) for a, b in pairs.values()]

        return work

    return with_columns(df, inputs, make, ", ".join(f"`{c}` double" for c in pairs))
