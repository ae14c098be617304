"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from tests.llm.rows import DOCUMENTS, documents, text
from vaultmart.llm import simhash
from vaultmart.llm.components import components


def plain_fingerprint(t):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(values, most):
    """Smallest key reachable for each (key, fingerprint), by merging all close pairs."""
    root = list(range(len(values)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, (_, a) in enumerate(values):
        for j, (_, b) in enumerate(values[:i]):
            if (a ^ b).bit_count() <= most:
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(values):
        if key is not None:
            least[find(i)] = min(key, least.get(find(i), key))
    return sorted(((key, print_, least.get(find(i))) for i, (key, print_) in enumerate(values)), key=str)


def test_documents(spark):
    rows = [*DOCUMENTS, *((100 + n, text(1, 2, 3, 4, 0) * 20 + f" tail {n}") for n in range(12))]
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    expected = groups([(i, plain_fingerprint(t)) for i, t in rows], 3)
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found), key=str) == expected


def test_links_of_close_fingerprints_in_large_buckets(spark):
    pick = random.Random(5)
    flip = lambda v, n: v ^ sum(1 << b for b in pick.sample(range(64), n))
    centres = [pick.getrandbits(64) for _ in range(20)]
    values = sorted({flip(pick.choice(centres), pick.randint(0, 4)) for _ in range(600)})
    frame = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint bigint")
    for part_rows in (50_000, 20):
        linked = components(simhash.fingerprint_links(frame, 3, part_rows)).collect()
        low = {r.high % 2**64: r.low % 2**64 for r in linked}
        sets = {}
        for v in values:
            sets.setdefault(low.get(v, v), set()).add(v)
        expected = {}
        for key, _, root in groups([(v, v) for v in values], 3):
            expected.setdefault(root, set()).add(key)
        assert sorted(map(sorted, sets.values())) == sorted(map(sorted, expected.values()))


def test_chain_of_links(spark):
    pairs = [(n + 1, n) for n in range(200)] + [(1000, 999)]
    found = components(spark.createDataFrame(pairs, "high bigint, low bigint")).collect()
    assert {tuple(r) for r in found} == {(n, 0) for n in range(1, 201)} | {(1000, 999)}


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
