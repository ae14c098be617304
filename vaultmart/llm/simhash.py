"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

Fingerprints within ``most`` differing bits agree on at least two of
``most + 2`` blocks of bits, so only fingerprints that share two blocks meet in
a task.  There each has a row of precomputed Hamming distances to many fixed
reference fingerprints (pivots).  By the triangle inequality two fingerprints
whose distances to any pivot differ by more than ``most`` are further apart
than that, so those pairs are discarded; the bits of the others are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.llm.columns import with_columns
from vaultmart.llm.components import components
from vaultmart.sources.tables import new_work_dir

BITS = 64
#: Reference fingerprints: fixed, random and therefore about 32 bits apart.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
#: Fingerprints of one bucket that a task takes at once; larger buckets are compared part by part.
PART_ROWS = 50_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles: a bit is set if it is in over half of their XXH64 hashes (seed 42).

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text with fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8", len(words) - size + 1)
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, text: str = "text", shingle: int = 3, made: str = "fingerprint") -> DataFrame:
    """``df`` with each text's fingerprint as a bigint of the same 64 bits."""

    def make():
        return lambda texts: (np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64),)

    return with_columns(df, [text], make, f"`{made}` bigint")


def smallest_linked(values: np.ndarray, most: int, pivots: np.ndarray = PIVOTS) -> np.ndarray:
    """For each of the distinct, ascending values the smallest it reaches over steps of at most ``most`` bits."""
    table = np.bitwise_count(values[:, None] ^ pivots).astype(np.int8)
    reached, left = values.copy(), np.arange(len(values))
    while len(left) > 1:
        start, left = left[0], left[1:]
        queue = [start]
        while queue and len(left):
            at = queue.pop()
            maybe = np.abs(table[left] - table[at]).max(1) <= most
            maybe[maybe] = np.bitwise_count(values[left[maybe]] ^ values[at]) <= most
            near, left = left[maybe], left[~maybe]
            reached[near] = values[start]
            queue.extend(near)
    return reached


def _bucket_links(most: int):
    """Links within each bucket of partitions sorted by bucket; at most one per fingerprint and bucket."""

    def links(parts: list[np.ndarray]) -> list[np.ndarray]:
        if sum(map(len, parts)) < 2:
            return []
        values = np.unique(np.concatenate(parts))
        linked = smallest_linked(values, most)
        return [np.stack([values, linked], 1)[linked != values]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, bucket = None, []  # the bucket that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(i).to_numpy() for i in range(4)], 1)
            values = batch.column(4).to_numpy().view(np.uint64)
            edges = np.array([0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)])
            found = []
            if key is not None and (keys[0] != key).any():
                found += links(bucket)
                bucket = []
            bucket.append(values[: edges[1]])
            if len(edges) > 2:
                found += links(bucket)
                for i in np.flatnonzero(np.diff(edges[1:-1]) > 1) + 1:
                    found += links([values[edges[i] : edges[i + 1]]])
                bucket = [values[edges[-2] :]]
            key = keys[-1]
            if found:
                yield as_batch(np.concatenate(found))
        if found := links(bucket):
            yield as_batch(found[0])

    def as_batch(pairs: np.ndarray) -> pa.RecordBatch:
        pairs = np.sort(pairs.view(np.int64), 1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 1]), pa.array(pairs[:, 0])], ["high", "low"])

    return run


def fingerprint_links(distinct: DataFrame, most: int = 3, part_rows: int = PART_ROWS) -> DataFrame:
    """Links (high, low) that connect all fingerprints within ``most`` bits, directly or over others.

    ``distinct`` has one bigint column of distinct fingerprints.
    """
    edges = np.linspace(0, BITS, most + 3).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]
    value = F.col(distinct.columns[0])
    keys = F.array(*[F.struct(F.lit(i).alias("masked"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    keyed = distinct.select(value.alias("value"), F.explode(keys).alias("key")).select("key.*", "value")
    # Buckets too large for one task: their rows go to every pair of parts that holds their own part.
    large = keyed.groupBy("masked", "bits").agg(F.ceil(F.count("*") / part_rows).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("value"), parts)
    pairs = F.transform(
        F.sequence(F.lit(0).cast("bigint"), parts - 1),
        lambda other: F.struct(F.least(own, other).alias("part"), F.greatest(own, other).alias("other_part")),
    )
    cells = keyed.join(large, ["masked", "bits"], "left").select(
        F.col("masked").cast("bigint").alias("masked"), "bits", F.explode(pairs).alias("pair"), "value"
    )
    cells = cells.select("masked", "bits", "pair.*", "value")
    place = ["masked", "bits", "part", "other_part"]
    return cells.repartition(*place).sortWithinPartitions(*place).mapInArrow(_bucket_links(most), "high bigint, low bigint")


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, most: int = 3
) -> DataFrame:
    """(key, fingerprint, component_id) for every row.

    Rows whose fingerprints differ in at most ``most`` bits are linked;
    ``component_id`` is the smallest key reachable over links, the row's own
    included.  Null and wordless texts have fingerprint 0 and are linked like
    any other.  A row with a null key keeps it and takes part, but names a
    component only as null where no other key is in it.  Repeated rows each
    have a row.
    """
    folder = new_work_dir(df.sparkSession, "simhash")
    made = fingerprints(df.select(key, text), text, shingle).select(key, "fingerprint")
    made.write.parquet(folder)
    made = df.sparkSession.read.parquet(folder)
    distinct = made.groupBy("fingerprint").agg(F.min(key).alias("least"))
    reached = components(fingerprint_links(distinct.select("fingerprint"), most))
    member = distinct.join(reached, distinct["fingerprint"] == reached["high"], "left").select(
        "fingerprint", "least", F.coalesce("low", "fingerprint").alias("root")
    )
    named = member.groupBy("root").agg(F.min("least").alias("component_id"))
    return made.join(member.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id"
    )
