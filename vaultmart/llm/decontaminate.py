"""Finding benchmark passages in documents by spaced seeds, tolerant of substituted words.

A seed is the hash of the words at fixed positions of a short window; the other
positions are ignored, so a window still matches when words there were changed.
Each document window is looked up among the benchmark's, and around every hit
the two texts are compared word by word along the same alignment.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.llm.columns import with_columns

WORD = re.compile(r"\w+")
#: Window positions that count.  Each mask ignores other positions.  Wherever the differences are in a stretch of
#: 13 or more words of which 80% are equal, at least one of these masks fits between them.
MASKS = ("1101111", "11010001011", "1110001000101")
#: Benchmark words compared at once; larger benchmarks are taken in slices, each in a pass over the documents.
SLICE_WORDS = 5_000_000


def whole_masks(words: int, differences: int) -> list[str]:
    """Masks as long as a short item, of which one fits wherever at most so many of its words differ.

    The words are cut into two blocks more than can hold a difference, so two blocks are equal throughout.
    """
    blocks = [n * (differences + 2) // words for n in range(words)]
    pairs = combinations(range(differences + 2), 2)
    return sorted({"".join("01"[b in pair] for b in blocks) for pair in pairs} - {"0" * words})


class PassageIndex:
    """The seeds of some benchmark items."""

    def __init__(self, items: list[tuple], masks: tuple[str, ...] = MASKS, least_words: int = 13, similarity: float = 0.8):
        self.least_words, self.similarity = least_words, similarity
        self.words: dict[str, int] = {}
        number = lambda w: self.words.setdefault(w, len(self.words) + 1)  # 0: a word of no item
        self.items = [(i, np.array([number(w) for w in WORD.findall((t or "").lower())], np.int64)) for i, t in items]
        self.items = [(i, codes) for i, codes in self.items if len(codes)]
        self.multipliers = np.random.default_rng(1).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
        # Items shorter than a stretch or a mask have masks of their own length.
        widest = max(least_words, *map(len, masks))
        groups = [(mask, [o for o, (_, c) in enumerate(self.items) if len(c) >= widest]) for mask in masks]
        for n in sorted({len(c) for _, c in self.items if len(c) < widest}):
            owners = [o for o, (_, c) in enumerate(self.items) if len(c) == n]
            groups += [(mask, owners) for mask in whole_masks(n, int(n * (1 - similarity) + 1e-9))]
        self.seeds = []
        for mask, owners in groups:
            if owners:
                found = [self.hashes(self.items[o][1], mask) for o in owners]
                key = np.concatenate([k for _, k in found])
                order = np.argsort(key, kind="stable")
                owner = np.repeat(owners, [len(k) for _, k in found])
                self.seeds.append((mask, key[order], owner[order], np.concatenate([at for at, _ in found])[order]))

    def hashes(self, codes: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window whose counted words are all benchmark words."""
        n = len(codes) - len(mask) + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        counted = [i for i, c in enumerate(mask) if c == "1"]
        at = np.arange(n)
        for i in counted:
            at = at[codes[at + i] > 0]
        key = np.zeros(len(at), np.uint64)
        for i in counted:
            key = (key ^ codes[at + i].astype(np.uint64)) * self.multipliers[i % 64]
            key ^= key >> np.uint64(29)
        return at, key

    def overlap(self, codes: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int]:
        """Words and equal words of the longest stretch of an alignment that is at least ``similarity`` alike."""
        a, b = max(0, shift), min(len(codes), shift + len(item))
        equal = codes[a:b] == item[a - shift : b - shift]
        # A stretch is alike enough if its sum is not negative, so it begins where the sum so far is no larger than at its end.
        gain = np.cumsum(np.where(equal, 1 - self.similarity, -self.similarity)).round(9)
        gain = np.concatenate([[0.0], gain])
        starts = np.searchsorted(-np.minimum.accumulate(gain), -gain)
        end = int((np.arange(len(gain)) - starts).argmax())
        start = int(starts[end])
        return end - start, int(equal[start:end].sum())

    def find(self, text: str | None) -> list[tuple[int, int, int, float]]:
        """(item, words, equal words, share of the item) for each item that the text holds."""
        get = self.words.get
        codes = np.array([get(w, 0) for w in WORD.findall((text or "").lower())], np.int64)
        tried = set()
        best: dict[int, tuple[int, int]] = {}
        for mask, keys, owners, places in self.seeds:
            at, key = self.hashes(codes, mask)
            low = np.searchsorted(keys, key)
            hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == key) if len(keys) else []
            for h in hit:
                for s in range(low[h], np.searchsorted(keys, key[h], side="right")):
                    aligned = (int(owners[s]), int(at[h] - places[s]))
                    if aligned in tried:
                        continue
                    tried.add(aligned)
                    item = self.items[aligned[0]][1]
                    words, equal = self.overlap(codes, item, aligned[1])
                    if words >= min(self.least_words, len(item)) and equal > best.get(aligned[0], (0, 0))[1]:
                        best[aligned[0]] = (words, equal)
        return [(self.items[o][0], w, e, e / len(self.items[o][1])) for o, (w, e) in sorted(best.items())]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    least_words: int = 13,
    similarity: float = 0.8,
    slice_words: int = SLICE_WORDS,
) -> DataFrame:
    """(key, item_id, n_words, n_equal, item_share) for each benchmark item that a document holds.

    An item is held when a stretch of at least ``least_words`` of its words (all
    of a shorter item) is in the document in order, with at least ``similarity``
    of the words equal; ``n_words`` and ``n_equal`` are those of the longest
    such stretch.  Words are compared in lower case, without punctuation.
    Null and empty texts hold nothing and are in no document; repeated rows are
    each reported.
    """
    items = benchmark.select(F.col(item_key).cast("bigint").alias("item"), F.col(item_text).alias("passage"))
    items = items.where(F.length("passage") > 0)
    letters = items.agg(F.coalesce(F.sum(F.length("passage")), F.lit(0))).first()[0]
    parts = 1 + letters // (6 * slice_words)
    found = None
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("passage"), F.lit(parts)) == part).distinct()
        rows = [tuple(r) for r in mine.collect()]  # at most about slice_words words
        index = docs.sparkSession.sparkContext.broadcast((rows, least_words, similarity))

        def make(index=index):
            rows, least, alike = index.value
            find = PassageIndex(rows, least_words=least, similarity=alike).find
            return lambda texts: ([[dict(zip(FOUND, f)) for f in find(t)] for t in texts],)

        held = with_columns(
            docs.select(key, text), [text], make,
            "found array<struct<item_id: bigint, n_words: int, n_equal: int, item_share: double>>",
        )
        held = held.select(key, F.explode("found").alias("found")).select(key, "found.*")
        found = held if found is None else found.union(held)
    return found


FOUND = ("item_id", "n_words", "n_equal", "item_share")
