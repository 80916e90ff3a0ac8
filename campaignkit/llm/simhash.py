"""Near-duplicate documents by 64-bit SimHash fingerprints (Charikar, 2002).

Two fingerprints that differ in at most four bits agree in at least four of their eight bytes.
The byte-position index uses that count as its filter: it is keyed by the smallest family of
byte triples of which every four agreeing positions hold one (Turan's bound, 20 triples), so a
pair meets in a bucket only when it agrees in three bytes. There the bytes it shares are tallied,
and pairs that reach the count are verified on all bits.

Buckets never emit their pairs. A breadth-first search inside a bucket visits each fingerprint
once and returns links that span its groups, at most one per member. Buckets over a fixed size
are cut into blocks, and every pair of blocks is searched by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm.frames import read, saved, small_side, utf8, with_results
from campaignkit.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Fingerprints of one bucket, or block of a bucket, searched together.
BLOCK = 2048
# Shingles whose bits are counted at a time, which bounds memory on very long texts.
CHUNK = 16_384


def _index_triples() -> list[tuple[int, int, int]]:
    """Byte triples such that any four of the eight positions include one.

    Positions fall into three classes taken in a circle; a triple is in the family when it lies
    within one class, or has two positions in a class and one in the next.
    """
    of = [0, 0, 0, 1, 1, 1, 2, 2]

    def covers(t: tuple[int, int, int]) -> bool:
        a, b, c = sorted(of[p] for p in t)
        if a == b == c:
            return True
        return (a == b and c == (a + 1) % 3) or (b == c and a == (b + 1) % 3)

    return [t for t in combinations(range(8), 3) if covers(t)]


def fingerprint(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: a bit is set when over half of the shingle hashes set it.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(words_per_shingle, len(words))
    starts, ends = starts[: len(words) - k + 1], ends[k - 1 :]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        pieces = [joined[a:b] for a, b in zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist(), strict=True)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(HASH_SEED)), np.uint64, len(pieces))
        set_bits += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(starts)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, words_per_shingle: int, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``fingerprint``, the 64 bits as a signed long; null texts are empty."""

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        values = np.fromiter((fingerprint(t, words_per_shingle) for t in utf8(batch, "text")), np.uint64, batch.num_rows)
        return {"fingerprint": values.view(np.int64)}

    return with_results(docs, "fingerprint long", lambda: compute, keep)


def near_ones(members: np.ndarray, one: np.uint64, max_bits: int) -> np.ndarray:
    """Which fingerprints are at most ``max_bits`` from ``one``.

    Each differing bit spoils one byte at most, so only those that share the other bytes are verified.
    """
    gaps = members ^ one
    shared = 8 - np.count_nonzero(gaps.view(np.uint8).reshape(-1, 8), axis=1)
    near = shared >= 8 - max_bits
    near[near] = np.bitwise_count(gaps[near]) <= max_bits
    return near


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between distinct fingerprints at most ``max_bits`` apart that join all such groups."""
    links = []
    rest = members
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            near = near_ones(rest, one, max_bits)
            if near.any():
                found = rest[near]
                links.extend(zip(repeat(int(one)), found.tolist()))
                frontier.extend(found)
                rest = rest[~near]
    return links


def _search_buckets(max_bits: int):
    """Searches runs of equal ``(bucket, block)`` in partitions sorted by them."""

    def links_of(bits: np.ndarray) -> list[tuple[int, int]]:
        if len(bits) == 2:
            return [(int(bits[0]), int(bits[1]))] if int(bits[0] ^ bits[1]).bit_count() <= max_bits else []
        return spanning_links(bits, max_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.empty((0, 2), np.int64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                new = np.column_stack([batch.column(c).to_numpy() for c in ("bucket", "block")])
                held_keys = np.concatenate([held_keys, new])
                held = np.concatenate([held, batch.column("fingerprint").to_numpy().view(np.uint64)])
            if not len(held):
                continue
            cuts = np.flatnonzero((held_keys[1:] != held_keys[:-1]).any(axis=1)) + 1
            bounds = np.concatenate(([0], cuts, [len(held)] if batch is None else [])).astype(np.int64)
            sizes = np.diff(bounds)
            links = [link for i in np.flatnonzero(sizes > 1) for link in links_of(held[bounds[i] : bounds[i + 1]])]
            held_keys, held = held_keys[bounds[-1] :], held[bounds[-1] :]
            if links:
                ends = np.array(links, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """``a, b``: links spanning every group of near fingerprints.

    ``prints`` holds distinct values in column ``fingerprint``. Up to four differing bits are
    found; the index promises no more.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the byte index finds fingerprints at most 4 bits apart")
    triples = _index_triples()
    byte = [F.shiftrightunsigned("fingerprint", 8 * (7 - p)).bitwiseAND(F.lit(255)) for p in range(8)]
    keys = F.array(
        *[F.shiftleft(F.lit(n).cast("long"), 24) + byte[i] * 65536 + byte[j] * 256 + byte[k] for n, (i, j, k) in enumerate(triples)]
    )
    posted = prints.select("fingerprint", F.explode(keys).alias("bucket"))
    sizes = posted.groupBy("bucket").agg(F.count("*").alias("members"))
    large = small_side(saved(sizes.where(F.col("members") > block)))
    blocks = F.ceil(F.col("members") / block)
    own = F.pmod(F.xxhash64("fingerprint", F.lit(7)), blocks)
    # A member of a large bucket goes to every pair of blocks that holds its own.
    pairs = F.when(F.col("members").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    )
    dealt = posted.join(large, "bucket", "left").select("fingerprint", "bucket", F.explode(pairs).alias("block"))
    return (
        dealt.repartition("bucket", "block")
        .sortWithinPartitions("bucket", "block")
        .mapInArrow(_search_buckets(max_bits), "a long, b long")
    )


def _rooted(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """``fingerprint, first, root``: every fingerprint once, with the least ``first`` of its rows.

    Fingerprints of one group, and only those, have the same ``root``.
    """
    distinct = saved(prints.groupBy("fingerprint").agg(F.min(first).alias("first")))
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits), "a", "b")
    # Fingerprints without a link stand alone.
    return distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicate_groups(
    docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs (doc_id, text)``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest doc_id reachable over such links, the document itself
    included. Equal fingerprints are grouped before the search. Rows with a null doc_id take
    part but never name a group; a group of only such rows has a null component_id.
    """
    prints = saved(with_fingerprints(docs.select("doc_id", "text"), words_per_shingle, ["doc_id"]))
    # Smallest id per group of several fingerprints, then back to these; all others have their own.
    rooted = saved(_rooted(prints, F.col("doc_id"), max_bits))
    named = rooted.groupBy("root").agg(F.min("first").alias("least"), F.count(F.lit(1)).alias("members"))
    named = small_side(saved(named.where("members > 1").drop("members")))
    classes = rooted.join(named, "root", "left").select("fingerprint", F.coalesce("least", "first").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(
    docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: the one of the smallest doc_id.

    Rows are told apart by all their values, not by doc_id: unlike texts under one doc_id both
    stay. Among rows of the smallest doc_id the smallest fingerprint decides, then hashes of
    the row. A row with a null doc_id stays only where its group has no other.
    """
    rows = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    # Two hashes of different seeds, 128 bits, stand for a row. Maps can't be hashed.
    values = [F.col(f"document.`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    rows = rows.withColumn("row", F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), "text", *values).alias("b")))
    prints = saved(with_fingerprints(rows.select("doc_id", "text", "row"), words_per_shingle, ["doc_id", "row"]))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint", "row")
    first = _rooted(prints, order, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select("document.*")


def near_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document, the fingerprint in hex."""
    groups = near_duplicate_groups(read(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
