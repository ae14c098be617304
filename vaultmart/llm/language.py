"""Language identification by unigram pieces, summed over all segmentations of each word.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut it into
pieces, computed by the forward algorithm; a text's is the product over its
words.  The piece probabilities are fitted by expectation maximisation on a
bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.llm.columns import with_columns

UNDETERMINED = "und"
#: Runs of letters; longer ones are scored in stretches, so that their probability stays a normal number.
WORD = re.compile(r"[^\W\d_]{1,64}")
#: Words whose scores a task remembers.
CACHED_WORDS = 400_000
#: Keeps the probability of a word near one whatever its length; letters are about this rare.
SCALE = 16.0
FLOOR = 1e-7
#: Words whose segmentations are held at once while fitting.
FIT_WORDS = 20_000


def letter_pieces(vocabulary_file: str) -> list[str]:
    """The lower-case letter pieces of a SentencePiece vocabulary, without word marks."""
    lib = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
    texts = (lib.id_to_piece(i).lstrip("▁").lower() for i in range(lib.get_piece_size()))
    return sorted({t for t in texts if t and t.isalpha()})


@dataclass
class LanguageModel:
    """Piece probabilities (a row per piece, a column per language)."""

    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray

    def scorer(self) -> WordScorer:
        return WordScorer(self.pieces, self.probabilities)


class WordScorer:
    """Scores batches of words for all languages at once."""

    def __init__(self, pieces: list[str], probabilities: np.ndarray):
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.letters = {p for p in pieces if len(p) == 1}
        # The last row stands for any letter outside the vocabulary: as rare in one language as in another.
        scaled = probabilities * SCALE ** np.array([len(p) for p in pieces])[:, None]
        self.scaled = np.vstack([scaled, np.full((1, probabilities.shape[1]), FLOOR * SCALE)])

    def lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
        """All pieces in the words as arcs (end, from node, to node, piece) by end; each word's first node; the node count."""
        arcs, first, at = [], [], 0
        for word in words:
            first.append(at)
            for end, (length, piece) in self.automaton.iter(word):
                arcs.append((end, at + end + 1 - length, at + end + 1, piece))
            if not self.letters.issuperset(word):
                unknown = len(self.scaled) - 1
                arcs += [(i, at + i, at + i + 1, unknown) for i, letter in enumerate(word) if letter not in self.letters]
            at += len(word) + 1
        table = np.array(arcs, np.int64).reshape(-1, 4)
        return table[np.argsort(table[:, 0], kind="stable")], np.array(first, np.int64), at

    def forward(self, table: np.ndarray, first: np.ndarray, nodes: int) -> np.ndarray:
        """Summed probability of all paths from a word's start to each node."""
        reach = np.zeros((nodes, self.scaled.shape[1]))
        reach[first] = 1.0
        for level in np.split(table, np.flatnonzero(np.diff(table[:, 0])) + 1):
            np.add.at(reach, level[:, 2], reach[level[:, 1]] * self.scaled[level[:, 3]])
        return reach

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """A row per word, a column per language; zeros where no segmentation exists."""
        if not words:
            return np.zeros((0, self.scaled.shape[1]))
        table, first, nodes = self.lattice(words)
        lengths = np.array([len(w) for w in words])
        total = self.forward(table, first, nodes)[first + lengths]
        known = (total > 0).all(1)
        return np.where(known[:, None], np.log(np.where(total > 0, total, 1.0)), 0.0)

    def expected_counts(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used over all segmentations, weighted by probability and word counts.

        Letters outside the vocabulary are left out.
        """
        table, first, nodes = self.lattice(words)
        ahead = self.forward(table, first, nodes)
        last = first + np.array([len(w) for w in words])
        behind = np.zeros_like(ahead)
        total = ahead[last]
        behind[last] = np.where(total > 0, counts / np.where(total > 0, total, 1.0), 0.0)
        used = np.zeros_like(self.scaled)
        for level in _by_start(table, first):
            flow = behind[level[:, 2]] * self.scaled[level[:, 3]]
            np.add.at(behind, level[:, 1], flow)
            np.add.at(used, level[:, 3], flow * ahead[level[:, 1]])
        return used[:-1]


def _by_start(table: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The arcs grouped by start position in their word, last position first."""
    start = table[:, 1] - first[np.searchsorted(first, table[:, 1], side="right") - 1]
    table, start = table[order := np.argsort(-start, kind="stable")], start[order]
    return np.split(table, np.flatnonzero(np.diff(start)) + 1)


def fit(
    labelled: DataFrame,
    vocabulary_file: str,
    text: str = "text",
    label: str = "lang",
    sample_documents: int = 300,
    rounds: int = 2,
) -> LanguageModel:
    """Piece probabilities of each label, from at most ``sample_documents`` whole texts per label.

    The sample takes the texts with the smallest hash, so it is the same in
    every run.  Rows without a label or
    text teach nothing.  Without any labelled text the model has no languages.
    """
    rows = labelled.select(F.col(label).alias("label"), F.col(text).alias("text"), F.xxhash64(text).alias("by")).dropna()
    # The sample is chosen by hash alone; texts are fetched for its few rows only, one for each hash.
    rank = F.row_number().over(Window.partitionBy("label").orderBy("by"))
    chosen = rows.select("label", "by").withColumn("rank", rank).where(F.col("rank") <= sample_documents)
    sample = rows.join(F.broadcast(chosen.select("label", "by").distinct()), ["label", "by"])
    sample = sample.groupBy("label", "by").agg(F.min("text").alias("text"))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{1,64})"), F.lit(1))).alias("word")
    counted = sample.select("label", words).groupBy("label", "word").count().collect()

    pieces = letter_pieces(vocabulary_file)
    languages = sorted({r["label"] for r in counted})
    at = {lang: i for i, lang in enumerate(languages)}
    index: dict[str, int] = {}
    for r in counted:
        index.setdefault(r["word"], len(index))
    counts = np.zeros((len(index), len(languages)))
    for r in counted:
        counts[index[r["word"]], at[r["label"]]] += r["count"]
    start = 1.0 / SCALE ** np.array([len(p) for p in pieces])
    probabilities = np.repeat(start[:, None], len(languages), axis=1)
    known = list(index)
    for _ in range(rounds if index else 0):
        scorer, used = WordScorer(pieces, probabilities), 0.01
        for a in range(0, len(known), FIT_WORDS):
            used = used + scorer.expected_counts(known[a : a + FIT_WORDS], counts[a : a + FIT_WORDS])
        probabilities = np.maximum(used / used.sum(0), FLOOR)
    return LanguageModel(languages, pieces, probabilities)


def identify(
    df: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """``df`` with the most likely language of each whole text and its probability among the model's.

    A null text, one without letters, and any text under a model without
    languages is ``und`` with score 0.  Letters outside the vocabulary are
    equally likely in all; equally likely languages resolve to the first by name.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # a row per vocabulary piece, whatever the corpus

    def make():
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        scorer = shared.value.scorer()
        rows: dict[str, int] = {}
        table = np.zeros((0, len(names) - 1))

        def work(texts):
            nonlocal table
            words = [WORD.findall(t.lower()) if t else [] for t in texts]
            if len(rows) > CACHED_WORDS:
                rows.clear()
                table = table[:0]
            new = list({w for found in words for w in found} - rows.keys())
            rows.update(zip(new, range(len(rows), len(rows) + len(new))))
            table = np.concatenate([table, scorer.log_probabilities(new)]) if new else table
            best, scores = [], []
            for t, found in zip(texts, words):
                if len(names) == 1 or not t or not any(map(str.isalpha, t)):
                    best.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = table[np.fromiter(map(rows.__getitem__, found), np.int64, len(found))].sum(0)
                likely = int(total.argmax())
                best.append(names[likely])
                scores.append(float(1.0 / np.exp(total - total[likely]).sum()))
            return best, scores

        return work

    return with_columns(df, [text], make, f"`{language}` string, `{score}` double")
