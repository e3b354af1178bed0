"""Quality rules for documents: counting rules and a hashed n-gram likelihood ratio.

Two multinomials over hashed byte n-grams are counted: one from trusted
documents, one from the whole corpus.  A document's score is the mean over its
n-grams of ``log(p_trusted / p_corpus)``.  Text of the trusted kind scores
around zero whatever its length; markup debris, shouting and symbol noise are
common in the corpus but not in the trusted part and score far below.

The method passes over the texts three times: to count the corpus, to count the
trusted part and to judge.  Only texts that pass a filter of the trusted ids are
shuffled to meet the list of them.  The filter has a fixed size, so the plan is
the same for every corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlife.llm import words as W
from custlife.llm.tables import documents
from custlife.sources.tables import read_table

#: Bytes in an n-gram, and the number of buckets they are hashed into.
NGRAM_BYTES = 4
BUCKETS = 1 << 16
#: Arrays that the counts of all buckets are split into on their way.
PARTS = 64
#: Bits of the filter that keeps texts of other than trusted documents from the shuffle.
FILTER_BITS = 1 << 25
#: The corpus distribution counts in the trusted one as this share of its n-grams.
PRIOR = 0.01
#: Documents with a lower mean log ratio are rejected.
LEAST_RATIO = -0.5
#: Base rules: fewest words, and the largest share of words in repeated three-word windows.
LEAST_WORDS = 50
MOST_REPEATED = 0.5

_SYMBOL = W.byte_table(*b"[#*$%&|<>]"[1:-1])
RULES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram, and the bounds of the texts among them.  None crosses two texts."""
    n = max(len(data) - NGRAM_BYTES + 1, 0)
    value = np.zeros(n, np.uint32)
    for j in range(NGRAM_BYTES):
        value |= data[j : j + n].astype(np.uint32) << np.uint32(8 * j)
    value *= np.uint32(2654435769)
    value ^= value >> np.uint32(15)
    value *= np.uint32(2246822519)
    inside = np.ones(n, bool)
    for j in range(1, NGRAM_BYTES):
        cut = bounds[1:-1] - j
        inside[cut[(cut >= 0) & (cut < n)]] = False
    total = np.zeros(n + 1, np.int64)
    np.cumsum(inside, out=total[1:])
    return (value >> np.uint32(16))[inside].astype(np.int64), total[np.minimum(bounds, n)]


def ngram_counts(docs: DataFrame) -> DataFrame:
    """``part`` and ``counts``: the n-grams of all texts by bucket, in ``PARTS`` arrays.

    Every task adds up its texts, and the arrays of all tasks meet by part.
    """
    form = "part int, counts array<long>"

    def rows(totals):
        for part, total in totals:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": pa.array([total])})

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in W.runs(batches):
            total += np.bincount(grams(*W.text_bytes(batch.column("text")))[0], minlength=BUCKETS)
        yield from rows((part, counts) for part, counts in enumerate(total.reshape(PARTS, -1)) if counts.any())

    def add(batches):
        totals = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                totals[part] = totals.get(part, 0) + counts.values.to_numpy()
        yield from rows(totals.items())

    return docs.select("text").mapInArrow(count, form).repartition("part").mapInArrow(add, form)


def only_listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, without shuffling most others.

    ``ids`` has no row twice.  A bitmap of hashed ids, cut into parts of a fixed
    size, goes to every task; the few other rows that pass it are left out by
    the join.  That is an inner join, as Spark would run a semi-join first.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmap = ids.groupBy(part.alias("__part")).agg(F.bitmap_construct_agg(bit).alias("__bits"))
    near = docs.join(F.broadcast(bitmap), part == F.col("__part"))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    near = near.filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*docs.columns)
    return near.join(ids.hint("merge"), "doc_id")


def log_ratios(corpus: DataFrame, trusted: DataFrame) -> np.ndarray:
    """``log(p_trusted / p_corpus)`` by bucket; zero where the corpus or the trusted part has nothing.

    Both have ``BUCKETS`` numbers, so they fit the driver at any corpus size.
    """

    def counts(table):
        total = np.zeros((PARTS, BUCKETS // PARTS))
        for row in table.collect():
            total[row["part"]] = row["counts"]
        return total.ravel()

    part = counts(trusted)
    if not part.sum():
        return np.zeros(BUCKETS, np.float32)
    p = counts(corpus)
    p /= p.sum()
    q = (part / part.sum() + PRIOR * p) / (1 + PRIOR)
    return np.log(np.divide(q, p, out=np.ones(BUCKETS), where=p > 0)).astype(np.float32)


def rules(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The counts behind the base rules, for each text."""
    word = W.NOT_SPACE[data]
    start, end, first = W.spans(word, bounds)
    hashed, n_words = W.hashes(data, start, end), np.diff(first)
    window, window_first, at = W.shingles(hashed, first, 3, short=False)
    twice, _ = W.seen(window, W.owners(window_first))
    repeated = np.zeros(len(hashed), bool)
    for j in range(3):
        repeated[at[twice] + j] = True
    n_repeat = W.per_text(repeated, first)
    line_start, line_end, _ = W.spans(W.NOT_NEWLINE[data], bounds)
    filled = np.searchsorted(start, line_start) < np.searchsorted(start, line_end)
    line_start, line_end = line_start[filled], line_end[filled]
    line_first = np.searchsorted(line_start, bounds)
    _, again = W.seen(W.hashes(data, line_start, line_end), W.owners(line_first))
    return {
        "n_words": n_words,
        "word_chars": W.per_text(word & W.CHARACTER[data], bounds),
        "n_symbols": W.per_text(_SYMBOL[data], bounds),
        "n_dup_lines": W.per_text(again, line_first),
        "n_repeat_words": n_repeat,
        "base_failed": (n_words < LEAST_WORDS) | (n_repeat > MOST_REPEATED * n_words),
    }


def fit(docs: DataFrame, trusted: DataFrame | None) -> np.ndarray:
    """The log ratio of each n-gram bucket, from all of ``docs`` and the trusted ones among them.

    ``trusted`` lists the ``doc_id`` of trusted documents; all of them are counted as such.
    """
    if trusted is None:
        return np.zeros(BUCKETS, np.float32)
    texts = docs.select("doc_id", "text")
    return log_ratios(ngram_counts(texts), ngram_counts(only_listed(texts, trusted.select("doc_id").dropna().distinct())))


def verdicts(texts: pa.Array, ratios: np.ndarray) -> dict[str, np.ndarray]:
    """Rule counts, mean log ratio and verdict for each text."""
    data, bounds = W.text_bytes(texts)
    found = rules(data, bounds)
    bucket, first = grams(data, bounds)
    total = np.zeros(len(bucket) + 1)
    np.cumsum(ratios[bucket], out=total[1:], dtype=np.float64)
    found["log_ratio"] = (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)
    found["kept"] = ~found["base_failed"] & (found["log_ratio"] >= LEAST_RATIO)
    return found


def judge(docs: DataFrame, trusted: DataFrame | None = None) -> DataFrame:
    """``doc_id``, the counts of the base rules, ``log_ratio`` and ``kept`` for every document.

    Without ``trusted`` documents only the base rules decide.  A null text
    counts as empty; an empty text has too few words and is rejected.  Rows
    that repeat are judged alike, each by itself.  ``docs`` may have further
    columns, which are ignored.
    """
    rows, ratios = docs.select("doc_id", "text"), fit(docs, trusted)

    def score(batches):
        for batch in W.runs(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **verdicts(batch.column("text"), ratios)})

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {id_type}, {RULES}, log_ratio double, kept boolean")


def keep_good(docs: DataFrame, trusted: DataFrame | None = None) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns as they were."""
    ratios = fit(docs, trusted)

    def good(batches):
        for batch in W.runs(batches):
            yield batch.filter(pa.array(verdicts(batch.column("text"), ratios)["kept"]))

    return docs.mapInArrow(good, docs.schema)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that people have labelled as good."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule counts and verdict."""
    return judge(documents(spark, data_dir, "doc_id", "text"), trusted_documents(spark, data_dir))
