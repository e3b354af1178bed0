"""Near-duplicate groups by b-bit MinHash.

A document is the set of its distinct word shingles.  Equal sets are collapsed
first, so thousands of exact copies cost as much as one.  For the rest:

1. ``PERMUTATIONS`` minima give ``BANDS`` band keys; only the two low bits of
   each minimum are kept and packed into four 64-bit words.
2. Documents that share a band key form a bucket.  Each is compared with the
   smallest document of its buckets, not with all of them.
3. A bit count over two packed signatures gives the similarity, corrected for
   low bits that agree by chance; pairs that are clearly too far apart go.  So
   do pairs whose parity sketches differ in more bits than their sets may.
4. What remains is confirmed on the full shingle sets and joined into groups.
5. Buckets that still hold more than one group are compared pair by pair
   between the groups, so no link that would join two of them is missed.
   This too is a bit count inside the join; only close pairs leave it.

Two documents at a similarity of 0.8 share no band with a probability below
one in ten million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlife.llm import words as W
from custlife.llm.components import components
from custlife.llm.tables import documents, stored

PERMUTATIONS, BANDS, LOW_BITS = 128, 32, 2
#: Six standard errors of the estimate: a pair that is similar enough is never lost to it.
MARGIN = 0.25
#: Bits of the parity sketch: bit i is set if an odd number of shingles falls on it.
PARITY_BITS = 1024
_random = np.random.default_rng(20)
_FACTOR = _random.integers(0, 1 << 31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)
_BAND = _random.integers(0, 1 << 63, (PERMUTATIONS // BANDS + 1, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SIGNATURE = "n_shingles long, content binary, bands array<long>, low_bits array<long>, parity array<long>"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text and their bounds."""
    data, bounds = W.text_bytes(texts)
    start, end, first = W.spans(W.NOT_SPACE[data], bounds)
    shingle, first, _ = W.shingles(W.hashes(W.lower(data), start, end), first, size)
    new = ~W.seen(shingle, W.owners(first))[1]
    total = np.zeros(len(new) + 1, np.int64)
    np.cumsum(new, out=total[1:])
    return shingle[new], total[first]


def signatures(texts: pa.Array, size: int) -> dict[str, pa.Array]:
    """Set size and digest, band keys, packed low bits and parity sketch of each text; none for an empty set."""
    shingle, first = shingle_sets(texts, size)
    n, filled = np.diff(first), np.flatnonzero(np.diff(first))
    at, x = first[filled], (shingle >> np.uint64(32)).astype(np.uint32)
    minima, sums = np.zeros((PERMUTATIONS, len(filled)), np.uint32), np.zeros((len(filled), 2), np.uint64)
    if len(filled):
        for i in range(PERMUTATIONS):
            minima[i] = np.minimum.reduceat(x * _FACTOR[i] + _SHIFT[i], at)
        sums[:, 0] = np.add.reduceat(shingle, at)
        sums[:, 1] = np.add.reduceat(W.mix(shingle ^ np.uint64(0x5851F42D4C957F2D)), at)
    wide = minima.astype(np.uint64).reshape(BANDS, -1, len(filled))
    keys = W.mix((wide * _BAND[1:]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None] * _BAND[0])
    low = (minima & np.uint32((1 << LOW_BITS) - 1)).astype(np.uint64).reshape(-1, 64 // LOW_BITS, len(filled))
    packed = (low << (np.arange(64 // LOW_BITS, dtype=np.uint64) * np.uint64(LOW_BITS))[:, None]).sum(axis=1, dtype=np.uint64)
    places = W.owners(first) * PARITY_BITS + (shingle & np.uint64(PARITY_BITS - 1)).astype(np.int64)
    odd = (np.bincount(places, minlength=len(n) * PARITY_BITS) & 1).astype(bool).reshape(len(n), PARITY_BITS)[filled]
    parity = np.packbits(odd, axis=1).view(np.uint64).reshape(len(filled), -1).T

    def lists(values: np.ndarray) -> pa.Array:
        length = np.where(n > 0, len(values), 0)
        offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(values.T).view(np.int64).ravel())

    digests = np.full(len(n), None, object)
    digests[filled] = [row.tobytes() for row in sums]
    return {"n_shingles": pa.array(n), "content": pa.array(digests, pa.binary()), "bands": lists(keys), "low_bits": lists(packed), "parity": lists(parity)}


def _bits(a: str, b: str, words: int, width: int) -> Column:
    """The number of fields of ``width`` (1 or 2) bits in which two packed arrays differ."""
    total = F.lit(0)
    for i in range(words):
        differ = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        if width == 2:
            differ = differ.bitwiseOR(F.shiftright(differ, 1)).bitwiseAND(F.lit(0x5555555555555555))
        total += F.bit_count(differ)
    return total


def may_be_similar(similarity: float) -> Column:
    """Whether rows with columns ``*_a`` and ``*_b`` can reach the similarity, by size and by bit counts.

    The size and the parity sketch never reject a pair that does: the sets
    differ in at least as many shingles as the sketches do in bits.
    """
    sizes = F.col("n_shingles_a") + F.col("n_shingles_b")
    near = F.least("n_shingles_a", "n_shingles_b") >= F.greatest("n_shingles_a", "n_shingles_b") * (similarity - 1e-9)
    odd = _bits("parity_a", "parity_b", PARITY_BITS // 64, 1) <= sizes * ((1 - similarity) / (1 + similarity) + 1e-9)
    chance = 1 / 2**LOW_BITS
    agree = 1 - _bits("low_bits_a", "low_bits_b", PERMUTATIONS * LOW_BITS // 64, LOW_BITS) / PERMUTATIONS
    return near & odd & ((agree - chance) / (1 - chance) >= similarity - MARGIN)


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    percent = round(100 * similarity)
    return pairs.join(left, "a").join(right, "b").filter(100 * shared >= percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept``
    marks that document.  A text with fewer than ``words`` words is one
    shingle; a text without words, or null, is linked with nothing and kept.
    A row without ``doc_id`` takes no part and is kept.  Rows that repeat a
    ``doc_id`` are in one group.  Further columns are ignored.
    """
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def sign(batches):
        for batch in W.runs(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **signatures(batch.column("text"), words)})

    signed = stored(rows.mapInArrow(sign, f"doc_id {id_type}, {SIGNATURE}"), "near_duplicates")
    classes = stored(
        signed.filter("doc_id is not null and n_shingles > 0")
        .groupBy("content")
        .agg(F.min("doc_id").alias("doc"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "low_bits", "parity")]),
        "near_duplicates",
    )
    bands = classes.select("doc", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("doc").alias("hub"), F.max("doc").alias("last")).filter("hub < last")
    members = stored(bands.join(buckets.select("band", "hub"), "band"), "near_duplicates")

    def collect_sets(batches):
        for batch in W.runs(batches):
            shingle, first = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "shingles": pa.ListArray.from_arrays(first.astype(np.int32), shingle.view(np.int64))}
            )

    wanted = members.select(F.col("doc").alias("doc_id")).distinct()
    sets = rows.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = stored(sets.mapInArrow(collect_sets, f"doc_id {id_type}, shingles array<long>"), "near_duplicates")

    sized = classes.select("doc", "n_shingles", "low_bits", "parity")
    a = sized.select(*[F.col(c).alias(f"{c}_a") for c in sized.columns])
    b = sized.select(*[F.col(c).alias(f"{c}_b") for c in sized.columns])
    close = may_be_similar(similarity)

    stars = members.filter("doc > hub").select("doc", "hub").distinct()
    stars = stars.join(a, F.col("doc") == F.col("doc_a")).join(b, F.col("hub") == F.col("doc_b")).filter(close)
    links = stored(_confirmed(stars.select(F.col("doc").alias("a"), F.col("hub").alias("b")), sets, similarity), "near_duplicates")
    groups = components(links)

    placed = members.select("band", "doc").join(groups, F.col("doc") == F.col("node"), "left")
    placed = stored(placed.select("band", "doc", F.coalesce("component", "doc").alias("component")), "near_duplicates")
    mixed = placed.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi")
    open_rows = placed.join(mixed.select("band"), "band").join(sized, "doc")
    x = open_rows.select("band", *[F.col(c).alias(f"{c}_a") for c in (*sized.columns, "component")])
    y = open_rows.select("band", *[F.col(c).alias(f"{c}_b") for c in (*sized.columns, "component")])
    across = x.join(y, "band").filter(F.col("component_a") < F.col("component_b")).filter(close)
    across = across.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).distinct()
    more = stored(_confirmed(across, sets, similarity), "near_duplicates")
    if not more.isEmpty():
        groups = components(links.union(more))

    named = classes.select("content", "doc").join(groups, F.col("doc") == F.col("node"), "left")
    named = named.select("content", F.coalesce("component", "doc").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "content").join(named, "content", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def keep_one_of_each(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the near-duplicates that ``near_duplicates`` does not keep, all columns as they were.

    Only the list of dropped documents meets the texts.  Of rows that repeat a
    ``doc_id`` one stays; rows without ``doc_id`` all stay.
    """
    found = near_duplicates(docs, words, similarity)
    repeated = found.filter("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"), F.first("kept").alias("kept"))
    repeated = stored(repeated.filter("n > 1 or not kept"), "near_duplicates")
    single = docs.join(repeated.select(F.col("doc_id").alias("__id")), F.col("doc_id") == F.col("__id"), "left_anti")
    again = docs.join(repeated.filter("kept").select(F.col("doc_id").alias("__id")), F.col("doc_id") == F.col("__id"), "left_semi")
    return single.unionByName(again.dropDuplicates(["doc_id"]))


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicates(documents(spark, data_dir, "doc_id", "text"), words=4)
