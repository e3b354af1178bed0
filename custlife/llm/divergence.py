"""Source divergence audit: how differently the sources of a language use its words.

A source that diverges from the others of its language is either a welcome
speciality or a sign of boilerplate, machine output or a wrong language label.
The audit gives every pair of sources one number, and every source the terms
it uses most beyond the language as a whole.

The counts are kept as stripes: a term maps to the number of documents that
have it and to its occurrences by source.  Every task folds whole documents
into a table of stripes and spills it when it grows too long; Spark merges the
spilled entries by term.  A merged stripe then holds all that the divergences
need of its term, so each one adds its part to them directly and no pair of
documents or of terms is ever formed.

All arithmetic is in whole numbers.  With ``V`` kept terms and ``N`` occurrences
of them in a source, a term that occurs ``c`` times there has the share ``p = 1 +
floor(SCALE * (c + 2) / (N + 2 V))``, and two shares differ by ``floor((p - q)^2 /
(p + q))``.  This is exact up to 9e15 occurrences.

Null texts, languages and sources count as empty ones, and rows that repeat
count each time.  A language without kept terms has divergences of zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlife.llm import words as W
from custlife.llm.tables import documents, stored

#: A term is kept in a language when at least so many of its documents have it.
LEAST_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
SCALE = 1_000_000_000
#: Entries of stripes that a task holds before it spills them.
HELD_ENTRIES = 400_000
#: Sources whose divergences one task sums at a time, and cells of the count tables it works on.
SOURCE_BLOCK = 256
CELLS = 1 << 20

#: Letters A to Z and every byte of a longer UTF-8 character.
_LETTER = W.byte_table(range(0x41, 0x5B), range(0x61, 0x7B), range(0x80, 0x100))
_KEYS = ["lang", "source", "term"]


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of some texts in order, and the bounds of each text's terms."""
    data, bounds = W.text_bytes(texts)
    letter = _LETTER[data]
    start, end, first = W.spans(letter, bounds)
    offsets = np.zeros(len(start) + 1, np.int64)
    np.cumsum(end - start, out=offsets[1:])
    values = pa.py_buffer(W.lower(data[letter]))
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), values).cast(pa.string()), first


def _folded(tables: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(tables).group_by(_KEYS).aggregate([("n_docs", "sum"), ("n", "sum")])
    return table.select([*_KEYS, "n_docs_sum", "n_sum"]).rename_columns([*_KEYS, "n_docs", "n"])


def _counted(batch: pa.RecordBatch) -> pa.Table:
    """The stripe entries of one batch of documents."""
    found, first = terms(batch.column("text"))
    coded = found.dictionary_encode()
    size = max(len(coded.dictionary), 1)
    pair, n = np.unique(W.owners(first) * size + coded.indices.to_numpy(), return_counts=True)
    owner = pa.array(pair // size)
    table = pa.table(
        {
            "lang": batch.column("lang").take(owner),
            "source": batch.column("source").take(owner),
            "term": coded.dictionary.take(pa.array(pair % size)),
            "n_docs": np.ones(len(pair), np.int64),
            "n": n.astype(np.int64),
        }
    )
    return _folded([table])


def stripes(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, term, counts`` for every kept term; ``counts`` lists ``source`` and ``n``.

    ``docs`` has non-null ``lang``, ``source`` and ``text``.
    """

    def fold(batches):
        held, entries = [], 0
        for batch in W.runs(batches):
            held.append(_counted(batch))
            entries += held[-1].num_rows
            if entries > HELD_ENTRIES:
                held = [_folded(held)]
                entries = held[0].num_rows
                if entries > HELD_ENTRIES // 2:
                    yield from held[0].to_batches()
                    held, entries = [], 0
        if held:
            yield from _folded(held).to_batches()

    entries = docs.select("lang", "source", "text").mapInArrow(fold, "lang string, source string, term string, n_docs long, n long")
    # Both groupings below work on the one shuffle by language and term.
    merged = entries.repartition("lang", "term").groupBy("lang", "term", "source")
    merged = merged.agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"))
    merged = merged.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return merged.filter(F.col("n_docs") >= least_documents).select("lang", "term", "counts")


def shares(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(SCALE * count / total)``, by long division in steps of a thousand."""
    whole, rest = np.divmod(count, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return 1 + whole


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _best(values: np.ndarray, names: pa.Array, before: list, top: int) -> list:
    """The ``top`` largest of ``before`` and the new values, ties by name."""
    if len(values) > top:
        near = np.flatnonzero(values >= np.partition(values, -top)[-top])
        values, names = values[near], names.take(pa.array(near))
    found = before + [(-v, name.encode()) for v, name in zip(values.tolist(), names.to_pylist())]
    return sorted(found)[:top]


def _sums(sources: dict[str, tuple[list[str], np.ndarray, int]], top: int):
    """A function for ``mapInArrow`` from stripes to each task's part of the divergences.

    ``sources`` gives each language's sources in order, the denominators of
    their shares, and that of the language.
    """

    def add(batches):
        pairs, best = {}, {}
        for batch in batches:
            langs, blocks = np.array(batch.column("lang").to_pylist(), object), batch.column("block").to_numpy()
            for lang, block in sorted(set(zip(langs, blocks.tolist()))):
                names, totals, whole = sources[lang]
                place = {name: i for i, name in enumerate(names)}
                low, high = block * SOURCE_BLOCK, min((block + 1) * SOURCE_BLOCK, len(names))
                total = pairs.setdefault((lang, block), np.zeros((high - low, len(names)), np.int64))
                rows = np.flatnonzero((langs == lang) & (blocks == block))
                step = max(CELLS // len(names), 1)
                for at in range(0, len(rows), step):
                    part = batch.take(pa.array(rows[at : at + step]))
                    term, counts = part.column("term"), part.column("counts")
                    source, n = counts.flatten().flatten()
                    coded = source.dictionary_encode()
                    column = np.array([place[s] for s in coded.dictionary.to_pylist()])[coded.indices.to_numpy()]
                    count = np.zeros((len(part), len(names)), np.int64)
                    count[np.repeat(np.arange(len(part)), np.diff(counts.offsets.to_numpy())), column] = n.to_numpy()
                    p, q = shares(count + 2, totals), shares(count.sum(axis=1) + 2, whole)
                    for s in range(low, high):
                        total[s - low] += difference(p[:, s : s + 1], p).sum(axis=0)
                        more = np.flatnonzero((count[:, s] > 0) & (p[:, s] > q))
                        values = difference(p[more, s], q[more])
                        best[lang, s] = _best(values, term.take(pa.array(more)), best.get((lang, s), []), top)
        rows = []
        for (lang, block), total in pairs.items():
            names = sources[lang][0]
            for s, line in enumerate(total.tolist(), block * SOURCE_BLOCK):
                rows += [(lang, names[s], "pair", names[t], v) for t, v in enumerate(line) if t != s]
        for (lang, s), found in best.items():
            rows += [(lang, sources[lang][0][s], "term", name.decode(), -v) for v, name in found]
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.string()] * 4 + [pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "source", "part", "item", "value"])

    return add


def divergences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language in ``docs``.

    Part ``pair`` has each other source of the language and how far apart the
    two are; part ``term`` has the ``top`` terms that the source uses more than
    its language does.  Further columns of ``docs`` are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(stripes(docs, least_documents), "stripes")
    counts = kept.select("lang", F.explode("counts").alias("of")).groupBy("lang", F.col("of.source").alias("source")).agg(F.sum("of.n").alias("n"))
    size = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    groups = docs.select("lang", "source").distinct().join(counts, ["lang", "source"], "left").join(size, "lang", "left").fillna(0)
    groups = stored(groups, "sources")

    # A row for each source of a language: the result has more rows than that.
    sources = {}
    for row in groups.orderBy("lang", "source").toLocalIterator():
        names, numbers = sources.setdefault(row["lang"], ([], []))
        names.append(row["source"])
        numbers.append((row["n"], 2 * row["n_terms"]))
    for lang, (names, numbers) in sources.items():
        n, smoothing = np.array(numbers).T
        sources[lang] = (names, n + smoothing, int(n.sum() + smoothing[0]))
    blocks = groups.groupBy("lang").agg(F.floor((F.count(F.lit(1)) - 1) / SOURCE_BLOCK).cast("int").alias("last"))
    placed = kept.join(blocks, "lang").select("lang", "term", "counts", F.explode(F.sequence(F.lit(0), "last")).alias("block"))

    parts = placed.mapInArrow(_sums(sources, top), "lang string, source string, part string, item string, value long")
    other = groups.select("lang", F.col("source").alias("item"))
    none = groups.join(other, "lang").filter("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    total = parts.unionByName(none).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = total.withColumn("rank", F.row_number().over(order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top))


def divergence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergences between the sources of all documents, and the terms that mark each source."""
    return divergences(documents(spark, data_dir, "lang", "source", "text"))
