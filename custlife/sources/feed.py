"""Parsing of delivered tab-separated sales files.

A delivered file arrives as text lines: line 1 is a tab-separated header
naming the fields, the other lines hold values in the header's order.
Fields are mapped by header name (unknown fields such as ``storeKey`` are
dropped), a trailing carriage return is removed, every field is trimmed of
spaces, and ``NA`` or an empty field is NULL.  Blank lines are skipped.

A data line is *valid* when it has as many fields as its header and every
non-NULL ``custKey``, ``SKU``, ``tnsCount`` is an optionally signed base-10
integer fitting BIGINT, ``dtKey`` one fitting INT, and ``gross`` an
optionally signed decimal with '.' and at most two decimals.  Invalid lines
are quarantined with a reason.

A file can be delivered more than once under the same name with the same
lines; only the earliest delivery counts.

All parsing is Catalyst expressions (``split``, ``array_position``,
``try_element_at``, regular expressions and ``try_cast``).  Each file's header
says where its fields are; this table with one row per file is joined to the
lines, which are split only after that join.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlife.sources.tables import TRANSACTION_COLUMNS

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

_TYPES = {
    "custKey": "bigint",
    "dtKey": "int",
    "SKU": "bigint",
    "productDesc": "string",
    "orderType": "string",
    "tnsCount": "bigint",
    "gross": "decimal(18,2)",
}


def _strip_cr(c: Column) -> Column:
    # Most lines have none, and looking for one is much cheaper than the expression.
    return F.when(F.contains(c, F.lit("\r")), F.regexp_replace(c, "\r$", "")).otherwise(c)


def is_blank(line: str) -> Column:
    """True for a line of nothing but spaces, with or without a carriage return at its end."""
    return F.trim(_strip_cr(F.col(line))) == ""


def earliest_deliveries(feed: DataFrame) -> DataFrame:
    """One row per ``feed_file``: ``arrived_at`` of its first delivery and ``deliveries``.

    Aggregates the distinct ``(feed_file, arrived_at)`` pairs, a table with
    one row per delivery.
    """
    d = feed.select("feed_file", "arrived_at").distinct()
    return d.groupBy("feed_file").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("deliveries")
    )


def first_delivery_lines(feed: DataFrame, partitions: int) -> DataFrame:
    """The lines of each file's earliest delivery, in so many partitions by ``feed_file``.

    The join needs the lines of a file together as well, so they are shuffled once for both.
    """
    first = earliest_deliveries(feed).select(F.col("feed_file").alias("__file"), F.col("arrived_at").alias("__first"))
    # No delivery is earlier than the first; written as an equality, the time would become a second key to shuffle by.
    is_first = (F.col("feed_file") == F.col("__file")) & (F.col("arrived_at") <= F.col("__first"))
    # A semi join would be moved below the partitioning and shuffle the lines again, as would another number on the right.
    first = first.repartition(partitions, "__file").hint("shuffle_hash")
    return feed.repartition(partitions, "feed_file").join(first, is_first).select(feed.columns)


def _fields(line: str, sep: str) -> Column:
    return F.split(_strip_cr(F.col(line)), re.escape(sep), -1)


def file_headers(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """What the header line of each file says about its fields.

    Output: the columns of ``lines`` but ``line_no`` and ``line``, ``n_header``,
    ``extra_fields`` (1 when there are unknown fields) and, for each known
    field, its place ``__at_<name>`` (NULL when it is missing).
    """
    known = F.array(*[F.lit(c) for c in TRANSACTION_COLUMNS])
    names = F.transform(_fields("line", sep), lambda x: F.trim(x))
    rows = lines.filter(F.col("line_no") == 1).withColumn("__names", names).drop("line_no", "line")
    return rows.select(
        *[c for c in rows.columns if c != "__names"],
        F.size("__names").alias("n_header"),
        (F.size(F.array_except("__names", known)) > 0).cast("int").alias("extra_fields"),
        *[F.nullif(F.array_position("__names", F.lit(c)).cast("int"), F.lit(0)).alias(f"__at_{c}") for c in TRANSACTION_COLUMNS],
    )


def first_delivery_headers(feed: DataFrame) -> DataFrame:
    """``file_headers`` of each file's earliest delivery, with its ``arrived_at``."""
    first = earliest_deliveries(feed).select("feed_file", "arrived_at")
    headers = file_headers(feed.select("feed_file", "arrived_at", "line_no", "line"))
    return headers.join(first, ["feed_file", "arrived_at"], "left_semi")


def _raw_field(name: str) -> Column:
    v = F.trim(F.try_element_at("__fields", F.col(f"__at_{name}")))
    return F.when(~v.isin("NA", ""), v)


#: An optionally signed run of decimal digits, and an optionally signed decimal with '.' and at most two decimals.
INTEGER, MONEY = r"\A[+-]?[0-9]+\z", r"\A[+-]?[0-9]+(\.[0-9]{1,2})?\z"


def _typed(name: str, raw: Column) -> Column:
    t = _TYPES[name]
    if t == "string":
        return raw
    # Only well-formed text reaches the cast, which then fails only on overflow.
    return F.when(raw.rlike(MONEY if name == "gross" else INTEGER), raw.try_cast(t))


def parse_lines(
    lines: DataFrame, keep: tuple[str, ...] = ("feed_file", "line_no"), sep: str = "\t", headers: DataFrame | None = None
) -> DataFrame:
    """Parses the data lines of one delivery per file.

    Output: ``keep`` columns (of the lines or the headers), the seven typed fields, ``line`` (the stored
    text), ``n_fields``, ``n_header``, ``extra_fields`` and ``reason``
    (NULL for a valid line, else ``field_count`` or ``bad_value``).  A value
    that does not parse as its type is NULL in the typed field.

    ``headers`` are the :func:`file_headers` of the files, by default those in
    ``lines``.  When they name an ``arrived_at``, only lines of that delivery count.

    """
    headers = file_headers(lines.select("feed_file", "line_no", "line"), sep) if headers is None else headers
    by = [c for c in ("feed_file", "arrived_at") if c in headers.columns]
    data = lines.filter((F.col("line_no") > 1) & ~is_blank("line"))
    data = data.select(*dict.fromkeys([*by, *[c for c in keep if c not in headers.columns], "line"]))
    # The table of headers is small beside the lines, so it is hashed and the lines need no sort.
    return parse_fields(data.join(headers.hint("shuffle_hash"), by), keep, sep)


def parse_fields(lines: DataFrame, keep: tuple[str, ...] = (), sep: str = "\t") -> DataFrame:
    """Parses data lines that have the columns of :func:`file_headers` beside them, as :func:`parse_lines` does.

    Raw fields, typed fields and the verdict are separate projections, so
    each field is extracted and cast once per line.  The expressions are kept
    short: the JVM never compiles a generated method of over 8000 bytes, and
    parsing is several times slower then.
    """
    j = lines.withColumn("__fields", _fields("line", sep)).select(
        *keep,
        "line",
        *[_raw_field(c).alias(f"__raw_{c}") for c in TRANSACTION_COLUMNS],
        F.size("__fields").alias("n_fields"),
        "n_header",
        "extra_fields",
    )
    j = j.select("*", *[_typed(c, F.col(f"__raw_{c}")).alias(c) for c in TRANSACTION_COLUMNS])
    bad = [F.col(f"__raw_{c}").isNotNull() & F.col(c).isNull() for c in TRANSACTION_COLUMNS if _TYPES[c] != "string"]
    reason = F.when(F.col("n_fields") != F.col("n_header"), "field_count").when(reduce(or_, bad), "bad_value")
    return j.select(*keep, *TRANSACTION_COLUMNS, "line", "n_fields", "n_header", "extra_fields", reason.alias("reason"))
