"""Words, lines and their hashes for a whole Arrow batch of texts at once.

The texts of a batch lie end to end in one byte buffer, so splitting and
hashing are a few numpy operations over that buffer instead of a Python loop
over words.  Every separator is an ASCII character, which never occurs inside
a longer UTF-8 character; working on bytes is therefore exact.

Hashes depend on the content alone: the same word has the same hash in every
text, task and run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in runs of about so many bytes, which bounds the memory of a task.
RUN_BYTES = 1 << 20
#: And of at most so many rows, for what operators hold for each text.
RUN_ROWS = 1000

_BASE = 0x9E3779B97F4A7C15
_powers = {}


def byte_table(*kept: int | range) -> np.ndarray:
    """A table over the 256 byte values that is true for the given ones."""
    table = np.zeros(256, bool)
    for k in kept:
        table[k if isinstance(k, int) else list(k)] = True
    return table


#: Bytes other than blank, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~byte_table(0x20, range(0x09, 0x0E))
NOT_NEWLINE = ~byte_table(0x0A)
#: Bytes that begin a character, that is, all but UTF-8 continuation bytes.
CHARACTER = ~byte_table(range(0x80, 0xC0))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def runs(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows again, in batches of about ``RUN_BYTES`` of text.  A longer text is alone."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + RUN_BYTES, side="right")) - 1
            last = min(max(last, first + 1), first + RUN_ROWS, batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end and the n + 1 bounds of the texts.  Null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all else as it is."""
    return _LOWER[data]


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of true bytes, none across two texts.

    The third array has n + 1 entries: the spans of text i are those from
    ``first[i]`` to ``first[i + 1]``.
    """
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[bounds[:-1][bounds[:-1] < len(inside)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return start, end, np.searchsorted(start, bounds)


def _power(n: int, inverse: bool) -> np.ndarray:
    if len(_powers.get(inverse, ())) < n:
        base = pow(_BASE, -1, 2**64) if inverse else _BASE
        factors = np.full(max(n, 2 * RUN_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[inverse] = np.cumprod(factors)
    return _powers[inverse]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, from one running polynomial over the buffer."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(len(data), False)[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * _power(len(data) + 1, True)[start])


def owners(first: np.ndarray) -> np.ndarray:
    """The text's number for each span."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(words: np.ndarray, first: np.ndarray, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, their bounds by text, and the first word of each.

    ``short``: a text with fewer words, but at least one, gives its whole
    sequence as a single shingle; else it gives none.
    """
    at = np.arange(len(words))
    ends = np.repeat(first[1:], np.diff(first))
    total = words.copy()
    for j in range(1, size):
        factor = np.uint64(pow(_BASE, 2 * j + 1, 2**64))
        total[: len(words) - j] += np.where(at[: len(words) - j] + j < ends[: len(words) - j], words[j:] * factor, np.uint64(0))
    keep = at + size <= ends
    if short:
        keep |= (at == np.repeat(first[:-1], np.diff(first))) & (at + size > ends)
    kept = np.flatnonzero(keep)
    return mix(total[kept]), np.searchsorted(kept, first), kept


def seen(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether its text has it more than once, and whether an earlier place has it."""
    keys = mix(values + owner.astype(np.uint64) * np.uint64(_BASE))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return twice, again


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are true between one bound and the next."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
