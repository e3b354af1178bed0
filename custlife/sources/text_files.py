"""Reading tab-separated sales files (optionally gzipped) with a header.

Spark's CSV reader maps columns by position and would round a gross with
three decimals; these files need mapping by header name and strict typing.
The files are read as text and the lines go through the same parser as the
landing feed (:mod:`custlife.sources.feed`) with the fixed seven-column
schema - nothing is guessed from the data.

Spark reads the lines of a file split in order, so the header and the first
lines of each file are picked while they stream by, without a sort.  A gzipped
file is one split; of a plain file in several splits, only the first one has
the header and the lines that a preview shows.  Small gzipped files are taken
whole, since opening one as text takes longer than reading it.
"""

from __future__ import annotations

import codecs
import gzip

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlife.sources.feed import file_headers, is_blank, parse_fields, parse_lines
from custlife.sources.tables import TRANSACTION_COLUMNS


#: Gzipped files of at most so many bytes are taken whole.
SMALL_FILE = 256 * 1024


def _files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    return spark.read.format(kind).option("recursiveFileLookup", "true").load(path)


def _identified(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("_metadata.file_path").alias("feed_file"),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_id"),
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file under ``path``: ``feed_file``, ``line``, the start of its split and a unique ``line_id``."""
    return _identified(_files(spark, path, "text"))


def _header_and_lines(gzipped: DataFrame) -> DataFrame:
    """The first line of each file as ``line`` and the ``lines`` after it; files without a line are left out."""

    def unpack(batches):
        for batch in batches:
            for content in batch.column("content"):
                # Bytes are split where Spark's text reader splits them, which also skips a byte order mark.
                found = gzip.decompress(content.as_buffer()).removeprefix(codecs.BOM_UTF8).splitlines()
                if found:
                    text = pa.array(found, pa.binary()).view(pa.string())
                    lines = pa.ListArray.from_arrays(pa.array([0, len(text) - 1], pa.int32()), text[1:])
                    yield pa.RecordBatch.from_arrays([text[:1], lines], ["line", "lines"])

    return gzipped.select("content").mapInArrow(unpack, "line string, lines array<string>")


def first_lines(lines: DataFrame, n: int) -> DataFrame:
    """The first line and the next ``n`` non-blank ones of each file, with ``line_no``."""

    def pick(batches):
        file, seen, filled = None, 0, 0
        for batch in batches:
            names, blank = batch.column("feed_file"), batch.column("blank").to_numpy(zero_copy_only=False)
            ends = np.flatnonzero(np.diff(names.dictionary_encode().indices.to_numpy())) + 1
            line_no, kept = np.zeros(len(blank), np.int64), np.zeros(len(blank), bool)
            for a, b in zip([0, *ends], [*ends, len(blank)]):
                if a == b:
                    continue
                if (name := names[int(a)].as_py()) != file:
                    file, seen, filled = name, 0, 0
                line_no[a:b] = np.arange(seen + 1, seen + b - a + 1)
                text = ~blank[a:b] & (line_no[a:b] > 1)
                nth = filled + np.cumsum(text)
                kept[a:b] = (line_no[a:b] == 1) | (text & (nth <= n))
                seen, filled = seen + b - a, nth[-1]
            columns = [names, batch.column("line"), batch.column("line_id"), pa.array(line_no)]
            yield pa.RecordBatch.from_arrays(columns, ["feed_file", "line", "line_id", "line_no"]).filter(pa.array(kept))

    rows = lines.filter("split_start = 0").select("feed_file", "line", "line_id", is_blank("line").alias("blank"))
    return rows.mapInArrow(pick, "feed_file string, line string, line_id long, line_no long")


def read_transactions(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Every non-blank data line of the files under ``path`` as a typed sales line.

    Fields are separated by ``sep`` (a tab by default) and mapped by header
    name; extra fields are ignored and missing ones are NULL; a value that
    does not parse as its type is NULL.  Repeated lines are all kept.
    """
    # Both filters are applied to the list of files, so each file is read in one way only.
    small = F.col("_metadata.file_path").endswith(".gz") & (F.col("_metadata.file_size") <= SMALL_FILE)
    whole = _header_and_lines(_files(spark, path, "binaryFile").filter(small))
    whole = file_headers(whole.withColumn("line_no", F.lit(1)), sep)
    lines = whole.select(F.explode("lines").alias("line"), *[c for c in whole.columns if c != "lines"])
    parsed = parse_fields(lines.filter(~is_blank("line")), sep=sep)

    # Only the first split of another file has its header, so headers and lines are read apart and joined.
    lines = _identified(_files(spark, path, "text").filter(~small))
    headers = file_headers(first_lines(lines, 0).withColumnRenamed("line_id", "header_id"), sep)
    others = parse_lines(lines.withColumn("line_no", F.lit(2)), ("line_id", "header_id"), sep, headers)
    # The header lines themselves are left out once they are known.
    others = others.filter("line_id <> header_id")
    return parsed.select(*TRANSACTION_COLUMNS).unionByName(others.select(*TRANSACTION_COLUMNS))


def preview_transactions(spark: SparkSession, path: str, n: int = 10, sep: str = "\t") -> DataFrame:
    """The first ``n`` non-blank data lines of each file, parsed permissively.

    Output: ``feed_file``, ``line_no`` and the seven typed fields.  Trying
    ``sep=","`` and ``sep="\\t"`` shows which separator a file uses.
    """
    chosen = first_lines(read_text_lines(spark, path), n)
    return parse_lines(chosen, sep=sep).select("feed_file", "line_no", *TRANSACTION_COLUMNS)
