"""Fingerprints that tell how much two texts differ: invertible Bloom lookup sketches.

A text is the set of its passages: its lines, long ones cut after words that
their hash picks, so an edit changes only the passages it touches.  Each passage
digest is added to three cells of a small table.  Subtracting the tables of
two texts cancels what they share; peeling cells that hold a single digest then
recovers exactly the passages in which they differ.  If there are too many for
the table, both are sketched again in a larger one.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlife.llm import words as W
from custlife.llm.tables import documents, stored

#: Cells of a fingerprint; a retry has ``GROWTH`` times as many.
CELLS, GROWTH = 24, 4
#: A passage has about so many words (a power of two).
PASSAGE_WORDS = 4
_CHECK = np.uint64((1 << 24) - 1)
_TABLES = np.array([0x2545F4914F6CDD1D, 0x9FB21C651E98DF25, 0xD6E8FEB86659FD93], np.uint64)
COMPARED = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct passage digests of each text and their texts' numbers.

    The low 24 bits of a digest check the others, so a sum of digests is not taken for one.
    """
    data, bounds = W.text_bytes(texts)
    start, end, first = W.spans(W.NOT_SPACE[data], bounds)
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    owner = W.owners(first)
    last = (W.hashes(data, start, end) & np.uint64(PASSAGE_WORDS - 1)) == 0
    last[:-1] |= (lines[start[1:]] != lines[start[:-1]]) | (owner[1:] != owner[:-1])
    last[-1] = True
    ends = np.flatnonzero(last)
    digest = W.hashes(data, start[np.concatenate([[0], ends[:-1] + 1])], end[ends]) >> np.uint64(24) << np.uint64(24)
    new = ~W.seen(digest, owner[ends])[1]
    return (digest | (W.mix(digest) & _CHECK))[new], owner[ends][new]


def _cells(digest: np.ndarray, owner: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each digest among those of all texts."""
    part = cells // 3
    place = (W.mix(digest[None, :] * _TABLES[:, None]) % np.uint64(part)).astype(np.int64)
    return owner * cells + place + np.arange(3)[:, None] * part


def sketch(digest: np.ndarray, owner: np.ndarray, n: int, cells: int, sign: int | np.ndarray = 1) -> tuple[np.ndarray, np.ndarray]:
    """The count and the sum of digests in every cell, for ``n`` texts."""
    count, total = np.zeros(n * cells, np.int64), np.zeros(n * cells, np.uint64)
    signs = np.broadcast_to(np.asarray(sign, np.int64), digest.shape)
    for at in _cells(digest, owner, cells):
        np.add.at(count, at, signs)
        np.add.at(total, at, digest * signs.astype(np.uint64))
    return count, total


def _peel(count: np.ndarray, total: np.ndarray, n: int, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """How many digests each difference holds, and whether all were recovered."""
    recovered = np.zeros(n, np.int64)
    while True:
        at = np.flatnonzero(np.abs(count) == 1)
        digest = total[at] * count[at].astype(np.uint64)
        body = digest >> np.uint64(24) << np.uint64(24)
        pure = (W.mix(body) & _CHECK) == (digest & _CHECK)
        at, digest, owner, sign = at[pure], digest[pure], at[pure] // cells, count[at[pure]]
        pure = (_cells(digest, owner, cells) == at).any(axis=0)
        digest, owner, sign = digest[pure], owner[pure], sign[pure]
        if not len(digest):
            left = (count != 0) | (total != 0)
            return recovered, ~left.reshape(n, cells).any(axis=1)
        new = ~W.seen(digest, owner)[1]
        less, summed = sketch(digest[new], owner[new], n, cells, sign[new])
        count -= less
        total -= summed
        recovered += np.bincount(owner[new], minlength=n)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """The share of passages that text i of ``a`` and text i of ``b`` have in common; 1 if both have none."""
    sizes = np.bincount(a[1], minlength=n) + np.bincount(b[1], minlength=n)
    differ, open_, cells = np.zeros(n, np.int64), np.arange(n), CELLS
    while len(open_):
        number = np.full(n, -1)
        number[open_] = np.arange(len(open_))
        in_a, in_b = number[a[1]] >= 0, number[b[1]] >= 0
        count, total = sketch(a[0][in_a], number[a[1][in_a]], len(open_), cells)
        less, summed = sketch(b[0][in_b], number[b[1][in_b]], len(open_), cells)
        recovered, done = _peel(count - less, total - summed, len(open_), cells)
        differ[open_[done]] = recovered[done]
        open_, cells = open_[~done], cells * GROWTH
    return np.where(sizes > 0, (sizes - differ) / np.maximum(sizes, 1), 1.0)


def written(digests: tuple[np.ndarray, np.ndarray], n: int) -> list[str]:
    """The sketches as text: for each cell its count in 16 bits and its sum in 64, in base 64."""
    count, total = sketch(*digests, n, CELLS)
    cells = np.empty(n * CELLS, np.dtype([("count", "<i2"), ("total", "<u8")]))
    cells["count"], cells["total"] = count.astype(np.int16), total
    return [base64.b64encode(row.tobytes()).decode() for row in cells.reshape(n, CELLS)]


def compare(texts: list[str], following: list[str]) -> dict[str, list]:
    """Fingerprints of each text and of its edit, and how near the text is to the edit and to the next text.

    The edit replaces the last quarter of the text by the beginning of the next one.
    """
    edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, following)]
    own, changed, later = (passages(pa.array(t, pa.string())) for t in (texts, edited, following))
    n = len(texts)
    return {
        "n_chars": [len(t) for t in texts],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": written(own, n),
        "edited_fingerprint": written(changed, n),
        "near_edited": likeness(own, changed, n),
        "near_next": likeness(own, later, n),
    }


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Every document with its fingerprint, compared with an edit and with the next document by ``doc_id``.

    The last document is followed by the first.  Null text counts as empty, and
    further columns are ignored.  The texts are shuffled once, into ranges of
    ``doc_id`` that stream through their tasks; only the first and last text of
    each range meet those of its neighbours.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    columns = [c.split()[0] for c in COMPARED.split(", ")]

    def edge(kind, batch, at):
        row = batch.slice(at, 1)
        return pa.RecordBatch.from_arrays(
            [row.column("doc_id"), pa.array([kind]), row.column("text"), *[pa.nulls(1, t) for t in types]], names
        )

    names = ["doc_id", "edge", "text", *columns]
    types = [pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]

    def stream(batches):
        held = None
        for batch in W.runs(batches):
            if held is None:
                yield edge("first", batch, 0)
            else:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            texts, held = batch.column("text").to_pylist(), batch.slice(batch.num_rows - 1)
            if len(texts) > 1:
                found = compare(texts[:-1], texts[1:])
                arrays = [pa.array(found[c], t) for c, t in zip(columns, types)]
                empty = pa.nulls(len(texts) - 1, pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(0, len(texts) - 1), empty, empty, *arrays], names)
        if held is not None:
            yield edge("last", held, 0)

    found = stored(ordered.mapInArrow(stream, f"doc_id {id_type}, edge string, text string, {COMPARED}"), "fingerprints")
    # Two rows for each range: a table that follows the number of tasks.
    edges = found.filter("edge is not null").select("doc_id", "edge", "text")
    order = Window.orderBy("doc_id", "edge")
    begin = F.first("text").over(order.rowsBetween(Window.unboundedPreceding, 0))
    edges = edges.withColumn("following", F.coalesce(F.lead("text").over(order), begin)).filter("edge = 'last'")

    def close(batches):
        for batch in W.runs(batches):
            texts = compare(batch.column("text").to_pylist(), batch.column("following").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(texts[c], t) for c, t in zip(columns, types)]], ["doc_id", *columns])

    closed = edges.select("doc_id", "text", "following").mapInArrow(close, f"doc_id {id_type}, {COMPARED}")
    return found.filter("edge is null").select("doc_id", *columns).union(closed)


def fingerprints_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edits."""
    return fingerprint_documents(documents(spark, data_dir, "doc_id", "text"))
