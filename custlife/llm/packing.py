"""Packing documents into fixed-length token sequences by harmonic classes.

A document of more than C/(k+1) and at most C/k tokens, for the capacity C,
belongs to class k, and a sequence of that class takes k of them whole.  Classes
go down to documents of ``SMALLEST`` tokens.  What k documents leave free is
filled from documents that are longer than a sequence, which have to be cut
anyway, and from those shorter than ``SMALLEST``.  So most documents stay whole
and no sequence is padded on the way.

Each task fills sequences of its own from the rows it reads, with no shuffle.
It holds at most one open sequence for each class, ``WAITING`` sequences that
wait to be filled, and the long document it cuts.  At its end the emptiest
sequences are taken apart to fill the others, and the last tokens go into
sequences whose length is a power of two, which need no padding.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlife.llm import words as W
from custlife.llm.tables import documents
from custlife.llm.tokens import encoder, tokenizer_file

CAPACITY = 2048
SMALLEST = 64
#: Sequences with all their documents that may wait to be filled; beyond them the next document is cut.
WAITING = 256
END_OF_DOCUMENT = 1
PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class _Sequences:
    """The open sequences of one task.  A piece is (document's row, start, ids, tokens of the document)."""

    def __init__(self, capacity: int, smallest: int, first_id: int):
        self.capacity, self.smallest, self.next_id = capacity, smallest, first_id
        self.open: dict[int, list] = {}
        self.waiting: list[tuple[int, list]] = []
        self.filling: deque[tuple] = deque()
        self.placed: list[tuple] = []

    def add(self, row, ids: np.ndarray) -> None:
        document = (row, 0, ids, len(ids))
        if not self.smallest <= len(ids) <= self.capacity or len(self.waiting) >= WAITING:
            self._fill_from(document)
            return
        k = self.capacity // len(ids)
        pieces = self.open.setdefault(k, [])
        pieces.append(document)
        if len(pieces) == k:
            self._wait(self.open.pop(k))

    def _wait(self, pieces: list) -> None:
        """Fill a sequence that has all its documents, or let it wait for something to fill it."""
        room = self._filled(pieces, self.capacity - sum(len(p[2]) for p in pieces))
        if room:
            self.waiting.append((room, pieces))
        else:
            self._close(pieces)

    def _filled(self, pieces: list, room: int) -> int:
        """Put what there is for filling into ``room`` and return what stays free."""
        while room and self.filling:
            row, start, ids, total = self.filling.popleft()
            pieces.append((row, start, ids[:room], total))
            if len(ids) > room:
                self.filling.appendleft((row, start + room, ids[room:], total))
            room -= len(pieces[-1][2])
        return room

    def _fill_from(self, document: tuple) -> None:
        self.filling.append(document)
        while self.waiting and self.filling:
            room, pieces = self.waiting.pop()
            room = self._filled(pieces, room)
            if room:
                self.waiting.append((room, pieces))
            else:
                self._close(pieces)
        # Nothing waits: keep less than two sequences for the next ones.
        while sum(len(p[2]) for p in self.filling) >= 2 * self.capacity:
            pieces = []
            self._filled(pieces, self.capacity)
            self._close(pieces)

    def _close(self, pieces: list) -> None:
        offset = 0
        for row, start, ids, total in pieces:
            self.placed.append((row, start, len(ids), total, self.next_id, offset, ids.tobytes()))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """Close what is open: the fullest sequences are filled from the emptiest."""
        rest = self.waiting + [(self.capacity - sum(len(p[2]) for p in pieces), pieces) for pieces in self.open.values()]
        rest = deque(sorted(rest, key=lambda r: r[0]))
        self.open, self.waiting = {}, []
        while rest:
            room, pieces = rest.popleft()
            while room:
                if not self.filling and not rest:
                    self.filling.extend(pieces)
                    break
                if not self.filling:
                    self.filling.extend(rest.pop()[1])
                room = self._filled(pieces, room)
            else:
                self._close(pieces)
        left = sum(len(p[2]) for p in self.filling)
        while left:
            size, pieces = min(self.capacity, 1 << (left.bit_length() - 1)), []
            self._filled(pieces, size)
            self._close(pieces)
            left -= size

    def take(self) -> list[tuple]:
        placed, self.placed = self.placed, []
        return placed


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, smallest: int = SMALLEST) -> DataFrame:
    """One row for each piece of a document, with its place and its token ids.

    ``doc_id``, ``start`` and ``length`` in the document's ids, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids``: little-endian
    unsigned 32-bit integers.  Every document ends with ``END_OF_DOCUMENT``, so
    an empty or null text is one token.  Rows that repeat a document are packed
    each by itself.  A sequence holds ``capacity`` tokens or a power of two, so
    nothing is padded.  ``capacity`` is a power of two.

    ``docs`` should be a stored table: a task that is run again then reads the
    same rows and makes the same sequences.
    """
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    names = ("doc_id", *[c.split()[0] for c in PIECES.split(", ")])

    def fill(batches):
        sequences = _Sequences(capacity, smallest, TaskContext.get().partitionId() << 40)
        schema = None

        def placed():
            columns = list(zip(*sequences.take())) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema)], names)

        for batch in W.runs(batches):
            schema = [batch.column("doc_id").type, *[pa.int64()] * 5, pa.binary()]
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder(tokenizer).encode(texts)):
                sequences.add(doc, np.frombuffer(ids + END_OF_DOCUMENT.to_bytes(4, "little"), "<u4"))
            yield placed()
        if schema:
            sequences.finish()
            yield placed()

    return rows.mapInArrow(fill, f"doc_id {id_type}, {PIECES}")


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents, with a checksum in place of their ids."""
    packed = pack(documents(spark, data_dir, "doc_id", "text"), tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
