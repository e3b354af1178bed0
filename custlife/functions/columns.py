"""Column expressions used across the library.

All of these build Catalyst expressions, so they run inside whole-stage
codegen; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two readings of the lifetime-value formulas.  "corrected" follows what the
# formulas are meant to compute; "as_written" reproduces them literally.
SEMANTICS = ("corrected", "as_written")


def check_semantics(semantics: str) -> str:
    if semantics not in SEMANTICS:
        raise ValueError(f"semantics must be one of {SEMANTICS}, got {semantics!r}")
    return semantics


def parse_date_key_col(dt_key: str | Column = "dtKey") -> Column:
    """Read an integer ``yyyyMMdd`` day key as a date.

    Keys that are NULL or not a real calendar date (20170230, 2017, 0) give
    NULL instead of failing the job, also under ANSI mode.  The key is split
    arithmetically into year, month and day and checked against the length
    of the month (Gregorian leap years) before ``make_date``.  This small
    integer expression is several times cheaper than formatting the key as
    text and parsing it, and gives the same dates for every eight-digit key.
    """
    key = F.col(dt_key) if isinstance(dt_key, str) else dt_key
    y = (key / 10000).cast("int")
    m = (key / 100).cast("int") % 100
    d = key % 100
    leap = ((y % 4) == 0) & (((y % 100) != 0) | ((y % 400) == 0))
    month_len = (
        F.when(m == 2, F.when(leap, 29).otherwise(28)).when(m.isin(4, 6, 9, 11), 30).otherwise(31)
    )
    ok = (key >= 10000101) & (key <= 99991231) & m.between(1, 12) & (d >= 1) & (d <= month_len)
    return F.when(ok, F.make_date(y, m, d))


def week_of_year_col(date: str | Column = "date") -> Column:
    """Week number counted in 7-day blocks from 1 January (1..53).

    This is not the ISO week: 1 January is always in week 1 and 31 December
    is in week 53.
    """
    d = F.col(date) if isinstance(date, str) else date
    return (F.floor((F.dayofyear(d) - 1) / 7) + 1).cast("int")


def sample_tag_col(seed: int, *parts: str | Column) -> Column:
    """Lowercase hex md5 of ``seed:part1:part2...`` (NULL parts omitted).

    A reproducible pseudo-random tag: the same seed and row always give the
    same tag, whatever the partitioning.  Dates are written ``yyyy-MM-dd``.
    """
    cols = [F.lit(str(seed))]
    for p in parts:
        cols.append((F.col(p) if isinstance(p, str) else p).cast("string"))
    return F.md5(F.concat_ws(":", *cols))


def discounted_value_col(
    money: str | Column,
    periods: str | Column,
    pr_churn: str | Column,
    pr_discount: str | Column | float = 0.05,
    semantics: str = "corrected",
) -> Column:
    """Sum of ``money / q**t`` over ``t = 1..periods``, ``q = (1+d)(1+p)``.

    The churn score ``p`` acts as a second discount rate, ``(1 + p)**-t``,
    not as a survival probability, and the discount ``d`` is per period.
    The geometric series is evaluated in closed form,
    ``money * (1 - q**-n) / (q - 1)``, or ``money * n`` when ``q = 1``.

    ``corrected``: the value is 0 when ``periods <= 0``.
    ``as_written``: the run ``1..n`` counts down when ``n < 1`` (as R's
    ``1:n`` does), so ``n = 0`` sums ``t = 1, 0`` and ``n = -1`` sums
    ``t = 1, 0, -1``.  Any NULL input gives NULL in both modes.
    """
    check_semantics(semantics)

    def c(x):
        if isinstance(x, Column):
            return x
        if isinstance(x, str):
            return F.col(x)
        return F.lit(x)

    m = c(money).cast("double")
    n = c(periods).cast("double")
    q = (F.lit(1.0) + c(pr_discount).cast("double")) * (F.lit(1.0) + c(pr_churn).cast("double"))
    any_null = m.isNull() | n.isNull() | q.isNull()
    up = F.when(q == 1.0, m * n).otherwise(m * (F.lit(1.0) - F.pow(q, -n)) / (q - F.lit(1.0)))
    if semantics == "corrected":
        return F.when(any_null, F.lit(None).cast("double")).when(n <= 0, F.lit(0.0)).otherwise(up)
    # t runs 1, 0, -1, ..., n: the terms are q**-1, q**0, ..., q**-n, i.e.
    # q**-1 * (1 + q + ... + q**(1-n)), a series of 2 - n terms.
    down = F.when(q == 1.0, m * (F.lit(2.0) - n)).otherwise(
        m * F.pow(q, F.lit(-1.0)) * (F.pow(q, F.lit(2.0) - n) - F.lit(1.0)) / (q - F.lit(1.0))
    )
    return F.when(any_null, F.lit(None).cast("double")).when(n >= 1, up).otherwise(down)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    Customer keys may be NULL, and a NULL customer is one customer, so the
    join uses ``<=>``.  The right side's key columns are dropped.
    """
    r = right
    renamed = {}
    for k in keys:
        alias = f"__r_{k}"
        r = r.withColumnRenamed(k, alias)
        renamed[k] = alias
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(r[renamed[k]])
        cond = e if cond is None else (cond & e)
    out = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(left[k], r[renamed[k]]))
    if how not in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        out = out.drop(*renamed.values())
    return out
