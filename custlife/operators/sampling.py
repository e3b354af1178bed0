"""Reproducible exact-size samples and splits.

Every row gets a tag from a seeded hash of its content, and a sample is the
``k`` rows with the smallest tags.  The tag depends only on the row and the
seed, so the sample is the same however the data is partitioned.

The ``k`` smallest tags are found without a global sort: rows are counted
per tag-prefix bucket (a partial aggregate; the prefix length is chosen
from the row count so that a bucket holds about a thousand rows), running
bucket totals locate the one bucket that holds the k-th tag, and only that
bucket's rows are ranked.  Rows in lower buckets are taken whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlife.config import stored
from custlife.functions.columns import null_safe_join, sample_tag_col
from custlife.operators.panel import SEQ_PANEL_CTE
from custlife.sources.tables import TRANSACTION_COLUMNS

ROWS_PER_BUCKET = 1000
MAX_BUCKET_BITS = 24  # at most 16,777,216 buckets
BROADCAST_KEYS = 1_000_000  # customer keys sent to every executor, about 50 MB there


def bucket_bits(n_rows: int) -> int:
    """Bits of the bucket prefix: about ``ROWS_PER_BUCKET`` rows per bucket."""
    if n_rows <= ROWS_PER_BUCKET:
        return 4
    return max(4, min(MAX_BUCKET_BITS, math.ceil(math.log2(n_rows / ROWS_PER_BUCKET))))


def hash_tag(seed: int, *cols: str | Column) -> Column:
    """A seeded 64-bit hash of the columns, a cheap tag for samples."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def _top_bits(df: DataFrame) -> DataFrame:
    """Adds ``__top``: the first 24 bits of the tag, in the tag's order.

    An md5 hex tag gives its first six hex digits; a 64-bit hash its top 24
    bits read as unsigned.  Within one bucket the rest of the tag orders the
    rows.
    """
    kind = df.schema["__tag"].dataType.typeName()
    if kind == "string":
        top = F.conv(F.substring("__tag", 1, MAX_BUCKET_BITS // 4), 16, 10).cast("long")
    else:
        top = F.shiftrightunsigned(F.col("__tag"), 64 - MAX_BUCKET_BITS)
    return df.withColumn("__top", top)


def _with_bucket(t: DataFrame, n_rows: int) -> DataFrame:
    shift = MAX_BUCKET_BITS - bucket_bits(n_rows)
    return t.withColumn("__bucket", F.shiftright(F.col("__top"), shift))


def _cut(t: DataFrame, k: int) -> tuple[int, int]:
    """The bucket holding the k-th smallest tag and how many rows to take from it.

    One job over the bucket counts (at most 2**24 rows, ranked in one task);
    only two numbers come back to the driver.  When ``k`` covers every row
    the cut lies past the last bucket.
    """
    counts = t.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    counts = counts.withColumn("__end", F.sum("__n").over(Window.orderBy("__bucket")))
    row = (
        counts.filter(F.col("__end") >= k)
        .orderBy("__bucket")
        .select("__bucket", (F.lit(k) - F.col("__end") + F.col("__n")).alias("__need"))
        .first()
    )
    if row is None:
        return 1 << 62, 0
    return int(row["__bucket"]), int(row["__need"])


def _ranked_cut(t: DataFrame, cut: int, need: int, flag: str, tiebreak) -> DataFrame:
    order = [F.col("__tag"), *[F.col(c).asc_nulls_last() for c in tiebreak]]
    rank = F.row_number().over(Window.partitionBy("__bucket").orderBy(*order))
    return t.filter(F.col("__bucket") == cut).withColumn(flag, (rank <= need).cast("int"))


def flag_smallest(
    df: DataFrame,
    tag: Column,
    k: int | None = None,
    fraction: float | None = None,
    flag: str = "is_selected",
    tiebreak: tuple[str, ...] = (),
) -> DataFrame:
    """Adds ``flag`` = 1 on the rows with the smallest ``tag``, else 0.

    Flags ``k`` rows, or ``ceil(fraction * N)`` of the ``N`` rows.  ``tag``
    is an md5 hex string or a 64-bit hash; ties are ordered by ``tiebreak``
    columns (identical rows are interchangeable).  The tagged frame is written
    to a run folder, since it is read three times: to count, to locate the cut
    and to flag; the row count sizes the buckets so that the boundary bucket,
    the only one ranked, holds about ``ROWS_PER_BUCKET`` rows.
    """
    t = stored(_top_bits(df.withColumn("__tag", tag)), "tagged")
    n = t.count()
    if k is None:
        k = math.ceil(fraction * n)
    t = _with_bucket(t, n)
    cut, need = _cut(t, k)
    outside = t.filter(F.col("__bucket") != cut).withColumn(flag, (F.col("__bucket") < cut).cast("int"))
    out = outside.unionByName(_ranked_cut(t, cut, need, flag, tiebreak))
    return out.drop("__tag", "__top", "__bucket")


def smallest(df: DataFrame, k: int, tag: Column, tiebreak: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` rows of ``df`` with the smallest ``tag`` (all rows if fewer).

    Nothing is persisted: after one count and one pass over the bucket
    counts, only rows in buckets up to the cut are kept, so for a small
    ``k`` the last pass is a selective filter.
    """
    n = df.count()
    t = _with_bucket(_top_bits(df.withColumn("__tag", tag)), n)
    cut, need = _cut(t, k)
    below = t.filter(F.col("__bucket") < cut)
    at = _ranked_cut(t, cut, need, "__sel", tiebreak).filter(F.col("__sel") == 1).drop("__sel")
    return below.unionByName(at).drop("__tag", "__top", "__bucket")


def sample_customers(tx: DataFrame, n: int = 30000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, customers)`` distinct customers, drawn uniformly.

    Customers are ranked by a seeded 64-bit hash of their key.
    """
    customers = tx.select("custKey").distinct()
    return smallest(customers, n, hash_tag(seed, "custKey"), tiebreak=("custKey",))


def restrict_to_customers(tx: DataFrame, customers: DataFrame, broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Every line of the given customers (NULL matches NULL), each line once.

    Listing a customer twice does not repeat its lines.  Up to
    ``broadcast_keys`` distinct customers are broadcast, so no line is
    shuffled.  With more, lines are shuffled by customer, except those of
    customers with over a thousandth of all lines: there are fewer than a
    thousand such customers, and they are broadcast.
    """
    keys = stored(customers.select("custKey").distinct(), "customers")
    if keys.count() <= broadcast_keys:
        return null_safe_join(tx, F.broadcast(keys), ["custKey"], "left_semi")
    counts = stored(tx.groupBy("custKey").agg(F.count(F.lit(1)).alias("n")), "customers")
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot = counts.filter(F.col("n") * 1000 > total).select("custKey")
    hot_listed = null_safe_join(hot, keys, ["custKey"], "left_semi")
    others = null_safe_join(tx, F.broadcast(hot), ["custKey"], "left_anti")
    return null_safe_join(tx, F.broadcast(hot_listed), ["custKey"], "left_semi").unionByName(
        null_safe_join(others, keys, ["custKey"], "left_semi")
    )


def sampled_customer_history(tx: DataFrame, n: int = 30000, seed: int = 42) -> DataFrame:
    """The complete history of a uniform sample of ``n`` customers."""
    return restrict_to_customers(tx, sample_customers(tx, n, seed))


def sample_rows(df: DataFrame, n: int = 1000, seed: int = 42, columns=TRANSACTION_COLUMNS) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, reproducibly.

    Repeated identical rows are distinct rows: they share a tag, and when
    the cut falls among them only as many as needed are taken.
    """
    return smallest(df, n, hash_tag(seed, *columns), tiebreak=tuple(columns))


def train_test_split(
    panel: DataFrame, ratio: float = 0.70, seed: int = 42, keys: tuple[str, ...] = ("custKey", "ymo", "week")
) -> DataFrame:
    """Adds ``is_train``: 1 on exactly ``ceil(ratio * N)`` rows, 0 on the rest.

    The tag of a row is the md5 of ``seed:custKey:ymo:week`` (dates as
    ``yyyy-MM-dd``, a NULL key omitted).  A customer can have rows on both
    sides.  The tagged panel is written once and serves the count, the
    cut and the flags.
    """
    return flag_smallest(panel, sample_tag_col(seed, *keys), fraction=ratio, flag="is_train")


def first_customers(customers: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` customers with the smallest keys, ascending, NULL last.

    A top-n: each partition keeps its own ``n`` smallest before one merge.
    """
    return customers.orderBy(F.col("custKey").asc_nulls_last()).limit(n)


# DuckDB SQL of the same results.



TRAIN_TEST_SPLIT_SQL = (
    "WITH "
    + SEQ_PANEL_CTE
    + """,
tagged AS (SELECT custKey, ymo, week,
                  md5(concat_ws(':', '42', CAST(custKey AS VARCHAR), strftime(ymo, '%Y-%m-%d'), CAST(week AS VARCHAR))) AS tag
           FROM sp),
n AS (SELECT COUNT(*) AS n FROM tagged)
SELECT custKey, ymo, week,
       CAST(row_number() OVER (ORDER BY tag) <= ceil(0.7 * (SELECT n FROM n)) AS INTEGER) AS is_train
FROM tagged"""
)

RESTRICT_TO_CUSTOMERS_SQL = """
SELECT t.custKey, t.dtKey, t.SKU, t.productDesc, t.orderType, t.tnsCount, t.gross
FROM tns_lines t
WHERE EXISTS (SELECT 1 FROM cust_lists l WHERE l.list_name = 'retention_q1' AND l.custKey IS NOT DISTINCT FROM t.custKey)"""

FIRST_CUSTOMERS_SQL = (
    "WITH "
    + SEQ_PANEL_CTE
    + """
SELECT custKey, COUNT(*) AS npurchases, CAST(SUM(gross) AS DOUBLE) / NULLIF(COUNT(gross), 0) AS mupurchase,
       CAST(coalesce(SUM(gross), 0) AS DECIMAL(28,2)) AS histvalue
FROM sp GROUP BY custKey ORDER BY custKey NULLS LAST LIMIT 1000"""
)
