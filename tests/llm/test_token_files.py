"""Bit-packed token files against the tokenizers library."""

import os
import random

import numpy as np
import tokenizers
from vaultmart.llm import token_files
from vaultmart.llm.token_files import TextEncoder, TokenFile, pack, unpack
from vaultmart.sources.tables import new_work_dir

from tests.llm.rows import DOCUMENTS, documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def library():
    made = tokenizers.Tokenizer.from_file(FILE)
    made.encode_special_tokens = True
    return made


def test_encoder_equals_library():
    pick = random.Random(2)
    parts = ["a", "é", "œ", "ß", "²", "3", "_", " ", "  ", "\n", "\t", "\r\n", "'s", "'", "'ll", "!", "\x1c", " ", "　", "中", "😀", "́", "The", "-", "<|endoftext|>", "½", "٣"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 12))) for _ in range(20_000)]
    plain = [e.ids for e in library().encode_batch(texts, add_special_tokens=False)]
    assert [list(i) for i in TextEncoder(FILE).encode(texts)] == plain


def test_signs_after_words():
    letters = ["a", "Word", "é", "ɏ", "ɐ", "²", "½", "٣", "中", "€", "´", "7", "\n", "\x1c", "l'a", "x.y", ""]
    signs = ["", ".", ",", "'", "'s", "''", "\"),", "...", "_", "&&&", "<|endoftext|>", ".\n"]
    texts = [f"{a} {b}{s} {c}{t} end" for a in ("", "first") for b in letters for c in letters for s in signs for t in signs]
    plain = [e.ids for e in library().encode_batch(texts, add_special_tokens=False)]
    assert [list(i) for i in TextEncoder(FILE).encode(texts)] == plain


def test_known_words_are_not_encoded_again_for_the_signs_after_them(monkeypatch):
    encoder, seen = TextEncoder(FILE), []
    whole = encoder.whole
    monkeypatch.setattr(encoder, "whole", lambda texts: seen.extend(texts) or whole(texts))
    encoder.encode(["see horses, rivers"])
    assert "horses" in "".join(seen)
    seen.clear()
    encoder.encode(["see horses rivers. horses!"])
    assert "horses" not in "".join(seen) and "rivers" not in "".join(seen)


def test_vocabulary_without_the_space(tmp_path):
    made = tokenizers.Tokenizer(tokenizers.models.BPE({"a": 0, "b": 1, "ab": 2, ".": 3}, [("a", "b")]))
    made.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    made.save(str(tmp_path / "small.json"))
    texts = ["a ab. b", "b a ab", "", "ab "]
    found = TextEncoder(str(tmp_path / "small.json")).encode(texts)
    assert [list(i) for i in found] == [made.encode(t).ids for t in texts]


def test_packing_round_trip():
    for bits in range(1, 33):
        ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint32)
        data = pack(ids, bits)
        assert len(data) == -(-1001 * bits // 8)
        assert (unpack(data, bits, 1001) == ids).all()


def test_files(spark, monkeypatch):
    folder = new_work_dir(spark, "test-tokens")
    token_files.write_token_files(documents(spark).repartition(4), FILE, folder)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    encode = library().encode
    ids = {}
    for i, t in DOCUMENTS:
        ids.setdefault(i, set()).add((*encode(t or "", add_special_tokens=False).ids, 0))
    at = 0
    for r in found:
        own = tuple(np.frombuffer(r.ids, "<u4").tolist())
        assert own in ids[r.doc_id] and r.n_tokens == len(own) and r.start == at
        at += len(own)
    keys = [r.doc_id for r in found]
    assert keys == sorted((i for i, _ in DOCUMENTS), key=lambda i: (i is not None, i))
    files = [TokenFile(bytes(r.content)) for r in spark.read.format("binaryFile").load(folder).orderBy("path").collect()]
    whole = np.concatenate([f.read(0, f.ids) for f in files])
    assert (files[-1].read(files[-1].ids - 3, 2) == whole[-3:-1]).all()


def test_several_files_from_one_partition(spark):
    rows = [(n, "word " * 9000) for n in range(12)] + [(12, "long " * 150_000), (13, None), (14, "word " * 65_534), (15, "last")]
    folder = new_work_dir(spark, "test-tokens")
    token_files.write_token_files(documents(spark, rows).coalesce(1), FILE, folder, file_blocks=2)
    files = [TokenFile(bytes(r.content)) for r in spark.read.format("binaryFile").load(folder).orderBy("path").collect()]
    files = [f for f in files if f.ids]
    assert [k for f in files for k in f.documents] == list(range(16))
    assert all(f.ids <= 2 * token_files.BLOCK_IDS or len(f.documents) == 1 for f in files) and len(files) > 2
    plain = {i: [*library().encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    at = 0
    for r in token_files.read_token_files(spark, folder).orderBy("start").collect():
        assert r.start == at and np.frombuffer(r.ids, "<u4").tolist() == plain[r.doc_id]
        at += r.n_tokens


def test_packed_files():
    """Every file but the last has as many records as a writer puts into one."""
    for blocks in (1, 2, 3):
        packer = token_files.FilePacker(17, blocks, 0)
        sizes = [5, 70_000, 65_536, 1, 65_535, 400_000, 0, 131_072, 196_608, 3, 65_530, 65_530, 9]
        ids = [np.arange(n, dtype="<u4") % 131_071 for n in sizes]
        records = [r for n, i in enumerate(ids) for r in packer.add(n, [i])] + list(packer.end())
        cut = [records[a : a + blocks + 1] for a in range(0, len(records), blocks + 1)]
        files = [TokenFile(b"".join(r + b"\n" for r in c)) for c in cut]
        assert [f.number for f in files] == list(range(len(files)))
        found = [f.read(int(a), int(n)) for f in files for a, n in zip(f.starts, f.counts)]
        assert len(found) == len(ids) and all((a == b).all() for a, b in zip(found, ids))


def test_empty_table(spark):
    folder = new_work_dir(spark, "test-tokens")
    token_files.write_token_files(documents(spark, []), FILE, folder)
    assert token_files.read_token_files(spark, folder).count() == 0
