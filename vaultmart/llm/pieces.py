"""SentencePiece BPE encoding by backtracking over longest matches, and decoding.

A segmentation is the one that merging by score arrives at exactly when every
two neighbouring pieces stay apart when their joined text is merged anew: the
first merge that crossed a border of it would also happen in that joined text.
So the encoder walks a text from left to right, takes the longest piece at each
position that is compatible with the piece before it, and steps back when none
is, marking the position as failed in a bit field so that it is tried only once.

Texts are cut first at places that no piece of the vocabulary spans, and each
distinct unit is encoded once per task.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from vaultmart.llm.columns import with_columns

SPACE = "\u2581"
LETTERS = "A-Za-zÀ-ʯ̀-῿"
#: Ways to cut a text, finest first; the first that splits no piece is used.
UNITS = (
    rf"{SPACE}*(?:[{LETTERS}]+|[^{LETTERS}{SPACE}\n]+|\n)|{SPACE}+",
    rf"{SPACE}*[^{SPACE}]+|{SPACE}+",
    r"(?s:.+)",
)
NEVER = float("-inf")
#: Distinct units, and distinct words with the signs around them, whose ids a task remembers.
CACHED_UNITS, CACHED_WORDS = 400_000, 800_000


class PieceTokenizer:
    """Encodes and decodes like the sentencepiece library does with the same BPE model file."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        lib, size = self.library, self.library.get_piece_size()
        texts = lib.id_to_piece(list(range(size)))
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i) for i in range(size)]
        self.ids = {t: i for i, t in enumerate(texts) if not special[i]}
        self.scores = {t: lib.get_score(i) for t, i in self.ids.items()}
        self.bytes = {int(t[3:5], 16): i for i, t in enumerate(texts) if lib.is_byte(i)}
        self.unknown = lib.unk_id()
        self.prefix = lib.normalize("a").startswith(SPACE)
        # Decoding: each id's bytes; control pieces are silent, an unknown piece reads as the library shows it.
        self.surface = [t.replace(SPACE, " ").encode() for t in texts]
        for i in range(size):
            if lib.is_control(i):
                self.surface[i] = b""
            elif lib.is_unknown(i):
                self.surface[i] = " \u2047 ".encode()
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        self.automaton = ahocorasick.Automaton()
        for t, i in self.ids.items():
            self.automaton.add_word(t, i)
        self.automaton.make_automaton()
        self.texts = texts
        self.characters = {t for t in self.ids if len(t) == 1}
        self.lengths = list(map(len, texts))
        # The longest other piece that each piece begins with, or -1.
        self.shorter = [next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), -1) for t in texts]
        self.unit = next(u for u in map(re.compile, UNITS) if all(u.fullmatch(t) for t in self.ids))
        self.by_word = self.unit.pattern != UNITS[-1]
        self.units: dict[str, tuple[int, ...]] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.apart: dict[int, bool] = {}  # by both pieces, the left in the upper bits
        self.history: dict[int, tuple[bool, list[float], list[str], list[str]]] = {}

    def remerge(self, piece: int) -> tuple[bool, list[float], list[str], list[str]]:
        """How merging by score builds a piece from its characters.

        Returns whether it ends in the piece itself, the score of each merge,
        and the first and last part before each merge and at the end.
        """
        if piece not in self.history:
            parts, steps = list(self.texts[piece]), []
            first, last = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                best = max(scores)
                if best == NEVER:
                    break
                at = scores.index(best)  # the leftmost among equals
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                steps.append(best)
                first.append(parts[0])
                last.append(parts[-1])
            self.history[piece] = (len(parts) == 1, [*steps, NEVER], first, last)
        return self.history[piece]

    def compatible(self, left: int, right: int) -> bool:
        """Whether two neighbouring pieces stay as they are when their joined text is merged anew.

        Replays the merges of both in the order of the joined text, until one
        across the border comes first or none is left.  At a text's start
        (``left`` is -1) merging only has to build the piece itself.
        """
        whole, b, starts, _ = self.remerge(right)
        if left < 0 or not whole:
            return whole
        whole, a, _, ends = self.remerge(left)
        i = j = 0
        while whole:
            across = self.scores.get(ends[i] + starts[j], NEVER)
            if a[i] >= across and a[i] >= b[j] and a[i] != NEVER:
                i += 1
            elif across >= b[j]:
                return across == NEVER
            else:
                j += 1
        return False

    def backtrack(self, text: str) -> list[int]:
        """Ids of a text whose every character is a piece."""
        lengths, longest, apart = self.lengths, self.automaton.iter_long, self.apart
        failed, at, found, before = 0, 0, [], -1
        piece = next(longest(text))[1]
        while True:
            end = at + lengths[piece]
            if not failed >> end & 1:
                pair = before << 32 | piece
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self.compatible(before, piece)
                if fits:
                    found.append(piece)
                    if end == len(text):
                        return found
                    at, before, piece = end, piece, next(longest(text, end))[1]
                    continue
            piece = self.shorter[piece]
            while piece < 0:  # nothing fits here: step back and shorten the piece before
                failed |= 1 << at
                piece = found.pop()
                at -= lengths[piece]
                before = found[-1] if found else -1
                piece = self.shorter[piece]

    def encode_unit(self, unit: str) -> tuple[int, ...]:
        """Ids of one unit; characters that are no piece become bytes, or the unknown id without byte pieces."""
        if self.characters.issuperset(unit):
            if len(self.apart) > CACHED_UNITS:
                self.apart.clear()
            return tuple(self.backtrack(unit))
        out: list[int] = []
        stretch: list[str] = []
        unknown = False
        for c in [*unit, None]:
            if c in self.ids:
                stretch.append(c)
                continue
            if stretch:
                out += self.backtrack("".join(stretch))
                stretch, unknown = [], False
            if c is not None:
                if self.bytes:
                    out += [self.bytes[b] for b in c.encode()]
                elif not unknown:
                    out.append(self.unknown)
                unknown = True
        return tuple(out)

    def encode_units(self, text: str) -> tuple[int, ...]:
        """Ids of a stretch of normalised text, unit by unit."""
        known, out = self.units, []
        for unit in self.unit.findall(text):
            ids = known.get(unit)
            if ids is None:
                if len(known) >= CACHED_UNITS:
                    known.clear()
                ids = known[unit] = self.encode_unit(unit)
            out += ids
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without begin or end ids."""
        text = self.library.normalize(text)
        if not self.by_word or SPACE * 2 in text or not text.startswith(SPACE):
            return list(self.encode_units(text))
        known, out = self.words, []
        for word in text[1:].split(SPACE):
            ids = known.get(word)
            if ids is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                ids = known[word] = self.encode_units(SPACE + word)
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@functools.cache
def tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer for each Python worker and file."""
    return PieceTokenizer(path)


def encode_texts(
    df: DataFrame, model_file: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None
) -> DataFrame:
    """``df`` with an array of the text's piece ids, and the text they decode to if ``decoded`` names a column.

    Null and empty texts have no ids.
    """

    def make():
        pieces = tokenizer(model_file)

        def work(texts):
            found = [pieces.encode(t or "") for t in texts]
            arrays = [np.array(i, np.int32) for i in found]
            return (arrays, list(map(pieces.decode, found))) if decoded else (arrays,)

        return work

    return with_columns(df, [text], make, f"`{ids}` array<int>" + (f", `{decoded}` string" if decoded else ""))


def decode_ids(df: DataFrame, model_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text that each array of ids stands for; a null array reads as empty."""

    def make():
        decode = tokenizer(model_file).decode
        return lambda rows: ([decode(r.tolist()) for r in rows],)

    return with_columns(df, [ids], make, f"`{text}` string")
