"""Token ids in bit-packed files with random access.

A file holds the ids of some documents one after another, each id in as many
bits as the vocabulary needs, in blocks of BLOCK_IDS.  After the blocks come
three tables (document ids, their token counts, the blocks' byte offsets) and a
trailer with the tables' sizes.  Any run of ids is read by unpacking only the
blocks it lies in.  Every part ends with a line feed, which is what lets Spark's
text writer store and commit the files on any file system.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultmart.llm.columns import slices
from vaultmart.sources.tables import name_parts

BLOCK_IDS = 1 << 16
#: Blocks of a file: 128 MiB at 16 bits per id.
FILE_BLOCKS = 1 << 10
TRAILER = "<qqqqq"  # documents, blocks, ids, bits per id, number of the file
NO_DOCUMENT = np.iinfo(np.int64).min  # stands for a null document id
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Where a text may not be cut before every single space.
SPACE_RUN = re.compile(rf" [{SPACE}]")
#: Words whose ids a Python worker remembers.
CACHED_WORDS = 900_000
#: New words that the library takes as one text.
JOINED_WORDS = 50
SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: The first character beyond the Latin letters.
AFTER_LATIN = "\u0250"
#: How byte-level vocabularies write a space.
SPACE_LETTER = "\u0120"


def stem(word: str) -> str:
    """A word without the signs at its end, which the usual split pattern takes apart from a letter or digit."""
    found = word.rstrip(SIGNS)
    return found if "0" <= found[-1:] < AFTER_LATIN and found[-1].isalnum() else word


class TextEncoder:
    """Ids by the tokenizers library, remembering those of words seen before.

    Byte-level tokenizers with the usual split pattern never join what stands
    before a single space with what follows, so each word is encoded by itself,
    with the space before it.  New words are encoded without the signs at their
    end, many in one text: a piece that begins with a space begins a word.  Other
    texts are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = tokenizers.Tokenizer.from_file(path)
        self.library.encode_special_tokens = True  # their names in a text are ordinary text
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (
            not spec.get("normalizer")
            and split.get("type") == "ByteLevel"
            and split.get("use_regex")
            and not split.get("add_prefix_space")
        )
        vocabulary = self.library.get_vocab()
        self.begins = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.begins[[i for piece, i in vocabulary.items() if piece.startswith(SPACE_LETTER)]] = True
        self.words: dict[str, bytes] = {}

    def whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def apart(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it."""
        texts = [" " + " ".join(words[a : a + JOINED_WORDS]) for a in range(0, len(words), JOINED_WORDS)]
        data = b"".join(self.whole(texts))
        at = np.flatnonzero(self.begins[np.frombuffer(data, "<u4")])
        if len(at) != len(words):  # a vocabulary without the space
            return self.whole([f" {w}" for w in words])
        at = [*(4 * at).tolist(), len(data)]
        return [data[a:b] for a, b in zip(at, at[1:])]

    def learn(self, new: list[str]) -> None:
        """Remembers the ids of new words, and of those without the signs at their end."""
        words, stems = self.words, [*map(stem, new)]
        unknown = list({s for s in stems if s not in words})
        words.update(zip(unknown, self.apart(unknown)))
        signs = list({w[len(s) :] for w, s in zip(new, stems)})
        ends = dict(zip(signs, self.whole(signs)))
        words.update([(w, words[s] + ends[w[len(s) :]]) for w, s in zip(new, stems) if len(w) > len(s)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        words = self.words
        cut = [t.split(" ") if self.by_word and not SPACE_RUN.search(t) else [t] for t in texts]
        self.learn(list({w for parts in cut for w in parts[1:] if w not in words}))
        first = self.whole([parts[0] for parts in cut])
        return [np.frombuffer(a + b"".join(map(words.__getitem__, parts[1:])), "<u4") for a, parts in zip(first, cut)]


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker and file."""
    return TextEncoder(path)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, lowest bit first."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data."""
    octets = np.frombuffer(data, np.uint8)
    wide = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        wide[:, : bits // 8] = octets[: count * bits // 8].reshape(count, -1)
    else:
        lanes = np.unpackbits(octets, bitorder="little", count=count * bits).reshape(count, bits)
        wide[:, : -(-bits // 8)] = np.packbits(lanes, axis=1, bitorder="little")
    return wide.view("<u4").reshape(-1)


class FilePacker:
    """Turns documents' ids into the records of one file after another.

    A file has ``blocks`` records of ids and one of tables, so that a writer that
    starts a new file after ``blocks + 1`` records cuts between documents.  Files
    that are full early get empty records; the ids of a document that is larger
    than a file share its last record.
    """

    def __init__(self, bits: int, blocks: int, number: int):
        self.bits, self.blocks, self.number = bits, blocks, number
        self.begin()

    def begin(self) -> None:
        self.documents, self.counts, self.offsets = [], [], []
        self.held, self.waiting, self.ids, self.records, self.at = [], 0, 0, 0, 0

    def add(self, document: int, ids: list[np.ndarray]) -> Iterator[bytes]:
        """Takes one document; yields the records that are complete."""
        count, most = sum(map(len, ids)), self.blocks * BLOCK_IDS
        if self.documents and self.ids + count > most:
            yield from self.end(more=True)
        self.documents.append(document)
        self.counts.append(count)
        self.held += ids
        self.waiting += count
        self.ids += count
        if self.ids >= most:
            yield from self.end(more=True)
        elif self.waiting >= BLOCK_IDS:
            yield from self.pack_held(self.waiting // BLOCK_IDS * BLOCK_IDS)

    def pack_held(self, count: int) -> Iterator[bytes]:
        ids = np.concatenate(self.held)
        self.held, self.waiting = [ids[count:]], len(ids) - count
        packed = [pack(ids[a : min(a + BLOCK_IDS, count)], self.bits) for a in range(0, count, BLOCK_IDS)]
        alone = self.blocks - self.records - 1
        for record in [*([data] for data in packed[:alone]), packed[alone:]]:
            if record:
                for data in record:
                    self.offsets.append(self.at)
                    self.at += len(data)
                self.at += 1
                self.records += 1
                yield b"".join(record)

    def end(self, more: bool = False) -> Iterator[bytes]:
        """The rest of a file; ``more`` fills it up, so that another can follow."""
        if not self.documents:
            return
        yield from self.pack_held(self.waiting)
        if more:
            yield from [b""] * (self.blocks - self.records)
        tables = np.array([*self.documents, *self.counts, *self.offsets], "<i8").tobytes()
        yield tables + struct.pack(TRAILER, len(self.documents), len(self.offsets), self.ids, self.bits, self.number)
        self.number += 1
        self.begin()


class TokenFile:
    """Reads one file's bytes."""

    def __init__(self, data: bytes):
        self.data = memoryview(data)
        end = len(data) - 1 - struct.calcsize(TRAILER)
        documents, blocks, self.ids, self.bits, self.number = struct.unpack(TRAILER, self.data[end : end + struct.calcsize(TRAILER)])
        tables = np.frombuffer(self.data[end - 8 * (2 * documents + blocks) : end], "<i8")
        self.documents, self.counts, self.offsets = np.split(tables, [documents, 2 * documents])
        self.starts = np.cumsum(self.counts) - self.counts

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file on."""
        if not count:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK_IDS, (start + count - 1) // BLOCK_IDS
        parts = []
        for block in range(first, last + 1):
            held = min(BLOCK_IDS, self.ids - block * BLOCK_IDS)
            at = int(self.offsets[block])
            parts.append(unpack(self.data[at : at + -(-held * self.bits // 8)], self.bits, held))
        return np.concatenate(parts)[start - first * BLOCK_IDS :][:count]


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 0,
    file_blocks: int = FILE_BLOCKS,
) -> None:
    """Encode every text, append ``end_id``, and write the ids to files in ascending order of the key, a whole number.

    Null texts are empty and null keys come first.  Files follow one another by
    name.  Each has whole documents, and at most ``file_blocks`` blocks unless one
    document has more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        bits = max(1, (encoder.library.get_vocab_size() - 1).bit_length())
        packer = FilePacker(bits, file_blocks, TaskContext.get().partitionId() << 32)
        end = np.array([end_id], "<u4")

        def records() -> Iterator[bytes]:
            for part in slices(batches):
                keys, texts = (part.column(c).to_pylist() for c in (0, 1))
                for k, ids in zip(keys, encoder.encode([t or "" for t in texts])):
                    yield from packer.add(NO_DOCUMENT if k is None else k, [ids, end])
            yield from packer.end()

        for data in records():
            yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])

    order = F.col(key).asc_nulls_first()
    ranged = docs.select(F.col(key).cast("bigint").alias(key), text).repartitionByRange(order).sortWithinPartitions(order)
    packed = ranged.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    packed.write.options(lineSep="\n", maxRecordsPerFile=file_blocks + 1).text(folder)
    name_parts(docs.sparkSession, folder, ".tokens")


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids) of every document in a folder's files.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = [TokenFile(c.as_buffer()) for c in batch.column(0) if len(c.as_buffer())]
            yield pa.RecordBatch.from_arrays([pa.array([f.number for f in files], pa.int64()), pa.array([f.ids for f in files], pa.int64())], ["file", "n"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                if not len(content.as_buffer()):
                    continue  # the file of a table without rows
                file = TokenFile(content.as_buffer())
                for a in range(0, len(file.counts), 256):
                    starts, counts = file.starts[a : a + 256], file.counts[a : a + 256]
                    ids = file.read(int(starts[0]), int(counts.sum()))
                    own = [i.tobytes() for i in np.split(ids, np.cumsum(counts)[:-1])]
                    keys = file.documents[a : a + 256]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, mask=keys == NO_DOCUMENT), pa.array(np.full(len(keys), file.number)), pa.array(starts), pa.array(counts), pa.array(own, pa.binary())],
                        [key, "file", "at", "n_tokens", "ids"],
                    )

    files = spark.read.format("binaryFile").load(folder).select("content")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    first = files.mapInArrow(totals, "file bigint, n bigint").select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    rows = files.mapInArrow(documents, f"`{key}` bigint, file bigint, at bigint, n_tokens bigint, ids binary")
    return rows.join(F.broadcast(first), "file").select(key, (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids")
