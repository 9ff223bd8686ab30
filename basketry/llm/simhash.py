"""Near-duplicate groups by SimHash fingerprints a few bits apart.

Equal fingerprints are collapsed first, so thousands of copies count as one.
Fingerprints at most two bits apart agree on at least two of four 16-bit
quarters; they are brought together under each pair of quarters, and a pair of
quarters shared by very many is divided further by the quarters of the
remaining bits, which bounds every group. Inside the groups a binary trie is
joined with itself: pairs of subtries are walked together from the highest bit
down, and a pair is dropped as soon as its differing bits exceed the limit.
A group hands on a spanning forest of its links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import numbered, place, stored, texts
from basketry.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints that share a pair of quarters are divided further above this number.
CROWD = 1024
# Shingle hashes unpacked to bits at a time, and fingerprints joined at a time.
HASH_BLOCK = 65_536
TRIE_BLOCK = 65_536


def simhash_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    component_id is the smallest doc_id reachable over fingerprints at most
    MAX_BITS bits apart, the row's own included. Texts without words (null,
    empty, blank) share fingerprint zero and link like any other. Repeated rows
    stay separate rows of the same group; a row without doc_id belongs to the
    group of its fingerprint but cannot name it. An empty table gives no rows.
    """
    marked = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_links(distinct.where("first_id is not null")))
    # Only fingerprints with several rows or links need a lookup.
    shared = (marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"),
                                         F.count(F.lit(1)).alias("rows"))
              .join(linked, F.col("first_id") == F.col("node"), "left")
              .where("rows > 1 or component is not null")
              .select("bits", F.coalesce("component", "first_id").alias("component")))
    return marked.join(shared, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.coalesce("component", "doc_id").alias("component_id"))


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the 64 fingerprint bits (as a signed long) of every whole text."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(str(t), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))],
                names=["doc_id", "bits"])

    source = texts(documents)
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(mark, f"doc_id {id_type}, bits bigint")


def fingerprint(text: str, shingle_words: int) -> int:
    """A bit is set if more than half of the shingles' 64-bit hashes have it set.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = ends - np.fromiter(map(len, words), np.int64, len(words)) - 1
    width = min(shingle_words, len(words))
    spans = list(zip(starts[:len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist()))
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for block in range(0, len(spans), HASH_BLOCK):
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in
                           spans[block:block + HASH_BLOCK]], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(spans)).tobytes(), "big")


def near_links(distinct: DataFrame) -> DataFrame:
    """a, b: ids of fingerprints at most MAX_BITS apart, enough links to connect each group.

    ``distinct`` holds each fingerprint (bits) once with an id (first_id).
    """
    halves = _under_masks(distinct.withColumn("outer_key", F.lit(0).cast("bigint")),
                          _listed(_kept_quarters(range(64))), "outer_key", "outer_key")
    crowded = halves.groupBy("outer_key").count().where(F.col("count") > CROWD) \
        .select("outer_key", F.lit(True).alias("crowded"))
    # 48 of the 64 bits are equal once a group is divided, so it has at most 65,536 members.
    finer = F.when(F.col("crowded").isNull(), F.array(F.lit(0).cast("bigint")))
    for mask in _kept_quarters(range(64)):
        free = [bit for bit in range(64) if not mask >> bit & 1]
        finer = finer.when(F.col("mask") == _signed(mask), _listed(_kept_quarters(free)))
    together = _under_masks(halves.join(crowded, "outer_key", "left"), finer, "outer_key", "key")
    groups = together.groupBy("key").agg(
        F.collect_list(F.struct("bits", "first_id")).alias("members")).where(F.size("members") > 1)
    id_type = distinct.schema["first_id"].dataType.simpleString()
    return groups.select("members").mapInArrow(_join_tries, f"a {id_type}, b {id_type}")


def _kept_quarters(bits: range | list[int]) -> list[int]:
    """The six masks that keep two of four equal parts of the given bit positions."""
    size = len(bits) // 4
    parts = [sum(1 << b for b in bits[i * size:(i + 1) * size]) for i in range(4)]
    return [a | b for a, b in combinations(parts, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _listed(masks: list[int]) -> Column:
    return F.array(*[F.lit(_signed(m)).cast("bigint") for m in masks])


def _under_masks(rows: DataFrame, masks: Column, before: str, key: str) -> DataFrame:
    """Each row once per mask, with a key made of the one before, the mask and the bits under it."""
    return rows.select("bits", "first_id", F.col(before).alias("before"), F.explode(masks).alias("mask")) \
        .select("bits", "first_id", "mask", F.xxhash64(
            "before", "mask", F.col("bits").bitwiseAND(F.col("mask"))).alias(key))


def _join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column(0)
        sizes = np.diff(members.offsets.to_numpy())
        flat = members.flatten()
        bits = flat.field("bits").to_numpy(zero_copy_only=False).view(np.uint64)
        ids = flat.field("first_id")
        group = np.repeat(np.arange(len(sizes)), sizes)
        # Whole groups are taken together up to a block of fingerprints.
        block = (np.cumsum(sizes) - sizes) // TRIE_BLOCK
        for number in np.unique(block):
            chosen = np.flatnonzero(np.repeat(block == number, sizes))
            left, right = spanning_links(*trie_pairs(group[chosen], bits[chosen]), len(chosen))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(chosen[left])), ids.take(pa.array(chosen[right]))],
                names=["a", "b"])


def trie_pairs(group: np.ndarray, bits: np.ndarray,
               budget: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in the same group whose bits differ in at most ``budget`` places.

    In sorted order a subtrie is a range. All pairs of subtries still in the
    running are split on one bit at a time; a pair that takes different branches
    spends one bit of its budget and is pruned when none is left.
    """
    order = np.lexsort((bits, group))
    ordered, owner = bits[order], group[order]
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    low_a, high_a = starts, np.r_[starts[1:], len(owner)]
    low_b, high_b, spent = low_a, high_a, np.zeros(len(starts), np.int64)
    for bit in range(63, -1, -1):
        ones = np.r_[0, np.cumsum((ordered >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        middle_a = high_a - (ones[high_a] - ones[low_a])
        middle_b = high_b - (ones[high_b] - ones[low_b])
        alone = low_a == low_b
        branches = [(low_a, middle_a, low_b, middle_b, spent, True),
                    (middle_a, high_a, middle_b, high_b, spent, True),
                    (low_a, middle_a, middle_b, high_b, spent + 1, True),
                    (middle_a, high_a, low_b, middle_b, spent + 1, ~alone)]
        kept = []
        for la, ha, lb, hb, used, wanted in branches:
            # A subtrie paired with itself needs two members.
            keep = (ha > la) & (hb > lb) & (used <= budget) & wanted & ((la != lb) | (ha - la > 1))
            kept.append([x[keep] for x in (la, ha, lb, hb, used)])
        low_a, high_a, low_b, high_b, spent = (np.concatenate(x) for x in zip(*kept))
    # Below the last bit a range holds equal fingerprints only, of which there is one.
    return order[low_a], order[low_b]


def spanning_links(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The links that join two parts not yet connected, in the given order."""
    parent = list(range(size))
    kept = []
    for link, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
        while parent[a] != a:
            parent[a] = a = parent[parent[a]]
        while parent[b] != b:
            parent[b] = b = parent[parent[b]]
        if a != b:
            parent[a] = b
            kept.append(link)
    return left[kept], right[kept]


def one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents that name their near-duplicate group, with all their columns.

    Of rows that repeat a doc_id one stays; rows without doc_id all stay.
    """
    groups = simhash_groups(documents, shingle_words)
    leaders = groups.where("doc_id = component_id").select(
        F.col("doc_id").alias("leader_id")).distinct()
    rows, doc_id = numbered(documents), place(documents, "doc_id")
    named = rows.join(leaders, F.col(doc_id) == F.col("leader_id")).drop("leader_id")
    return (named.dropDuplicates([doc_id]).unionByName(rows.where(F.col(doc_id).isNull()))
            .toDF(*documents.columns))
