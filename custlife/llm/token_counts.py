"""Token counts by section, from one encoding of each whole text.

Encoding sections one by one would count other tokens than training sees, as a
token may reach across the end of a section.  So a text is encoded once, each
token keeps its span of characters, and a sorted interval join inside the text
finds the section for it.  A token that crosses a boundary goes to one section
by the rule: ``"first"`` gives it to the section of its first byte, ``"most"``
to the one that holds most of its bytes, the earlier one if they are equal.
Either way the sections add up to the tokens of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlife.llm import words as W
from custlife.llm.tables import documents
from custlife.llm.tokens import encoder, token_bytes, tokenizer_file

RULES = ("first", "most")


def field_texts(*fields: str) -> Column:
    """The fields of a row as the parts of one text, for ``parts`` of ``count_tokens``.  Null counts as empty."""
    return F.array(*[F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields])


def _count(ids: np.ndarray, lengths: np.ndarray, ends: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them reach into another."""
    stop = np.cumsum(lengths[ids])
    start = stop - lengths[ids]
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop - 1, side="right")
    owner, crossing = first, np.flatnonzero(first != last)
    if rule == "most":
        owner = first.copy()
        for i in crossing:
            cuts = np.clip(ends[first[i] : last[i] + 1], start[i], stop[i])
            owner[i] = first[i] + int(np.argmax(np.diff(np.concatenate([[start[i]], cuts]))))
    n = len(ends)
    return np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def count_tokens(docs: DataFrame, tokenizer: str, parts: Column | None = None, rule: str = "first") -> DataFrame:
    """``doc_id, section, n_tokens, n_crossing`` for every section of every row.

    Sections are the lines of ``text``, or the texts in the array ``parts``,
    which are joined without a separator.  They are numbered from 0; an empty
    one has no tokens but keeps its row, so an empty or null text gives one row
    with 0.  ``n_crossing`` counts the section's tokens that reach into another
    one.  Rows that repeat are counted each by itself.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, got {rule!r}")
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text") if parts is None else parts.alias("parts"))
    if parts is not None:
        rows = rows.select("doc_id", F.array_join("parts", "").alias("text"), F.transform("parts", lambda p: F.octet_length(p)).alias("sizes"))
    by_line, id_type = parts is None, rows.schema["doc_id"].dataType.simpleString()

    def count(batches):
        lengths = token_bytes(tokenizer)
        for batch in W.runs(batches):
            texts = batch.column("text").to_pylist()
            sizes = None if by_line else batch.column("sizes").to_pylist()
            found = []
            for i, ids in enumerate(encoder(tokenizer).encode(texts)):
                if by_line:
                    data = np.frombuffer(texts[i].encode(), np.uint8)
                    ends = np.append(np.flatnonzero(data == 10) + 1, len(data))
                else:
                    ends = np.cumsum(sizes[i], dtype=np.int64)
                found.append(_count(np.frombuffer(ids, "<u4"), lengths, ends, rule))
            counts = [len(n) for n, _ in found]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), counts))),
                    "section": np.concatenate([np.arange(n, dtype=np.int32) for n in counts]),
                    "n_tokens": np.concatenate([n for n, _ in found]),
                    "n_crossing": np.concatenate([c for _, c in found]),
                }
            )

    return rows.mapInArrow(count, f"doc_id {id_type}, section int, n_tokens long, n_crossing long")


def token_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_tokens(documents(spark, data_dir, "doc_id", "text"), tokenizer_file())
