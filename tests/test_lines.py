"""Line-grain sequencing against DuckDB: per customer-day the range of line numbers is fixed."""

import numpy as np
from pyspark.sql import functions as F

from custlife.operators import churn, lifetimes, panel
from custlife.plans import line_churn
from custlife.sources.tables import transactions
from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tests.test_model import numpy_logit

PER_DAY_SQL = """
WITH d AS (SELECT custKey, CAST(try_strptime(CAST(dtKey AS VARCHAR), '%Y%m%d') AS DATE) AS date FROM tns_lines),
c AS (SELECT custKey, date, COUNT(*) AS n FROM d WHERE date IS NOT NULL GROUP BY custKey, date),
o AS (SELECT *, SUM(n) OVER (PARTITION BY custKey ORDER BY date) - n AS before FROM c)
SELECT custKey, date, CAST(before + 1 AS INTEGER) AS first_seq, CAST(before + n AS INTEGER) AS last_seq, n FROM o"""

TIMELAG_SQL = """
WITH d AS (SELECT custKey, CAST(date_trunc('month', try_strptime(CAST(dtKey AS VARCHAR), '%Y%m%d')) AS DATE) AS ymo
           FROM tns_lines),
m AS (SELECT ymo, row_number() OVER (ORDER BY ymo) AS j FROM (SELECT DISTINCT ymo FROM d WHERE ymo IS NOT NULL)),
cm AS (SELECT DISTINCT custKey, j FROM d JOIN m USING (ymo))
SELECT custKey, CAST(SUM(coalesce(j - prev, 0)) AS BIGINT) AS total_lag
FROM (SELECT custKey, j, lag(j) OVER (PARTITION BY custKey ORDER BY j) AS prev FROM cm) GROUP BY custKey"""


def test_line_numbers_per_day(spark):
    folder = data_dir("odd")
    s = panel.sequenced_lines(transactions(spark, folder)).withColumn("purchase_seq", F.col("purchase_seq").cast("int"))
    per_day = s.groupBy("custKey", "date").agg(
        F.min("purchase_seq").alias("first_seq"), F.max("purchase_seq").alias("last_seq"), F.count(F.lit(1)).alias("n")
    )
    assert_same(per_day, duck(folder), PER_DAY_SQL)


def test_line_recency_sums_month_gaps(spark):
    folder = data_dir("odd")
    s = panel.sequenced_lines(transactions(spark, folder))
    lag = s.groupBy("custKey").agg(F.sum("timelag").cast("bigint").alias("total_lag"))
    assert_same(lag, duck(folder), TIMELAG_SQL)
    firsts = s.groupBy("custKey", "ymo").agg(F.sum("first_of_month").alias("k"))
    assert firsts.filter(F.col("k") != 1).count() == 0


def _history(spark):
    """Customer 1 buys in months 1 and 2 of 12 and customer 2 in every month."""
    rows = [(1, 20160105), (1, 20160105), (1, 20160220)] + [(2, 20160001 + 100 * m) for m in range(1, 13)]
    return spark.createDataFrame([(c, d, 5, "x", "web", 1, None) for c, d in rows], transactions(spark, data_dir("odd")).schema)


def test_labels_of_lines(spark):
    lines = panel.sequenced_lines(_history(spark))
    found = {s: line_churn.label_lines(lines, s).filter("churned = 1").select("custKey", "j").collect() for s in ("corrected", "as_written")}
    assert found == {"corrected": [(1, 2)], "as_written": [(1, 2)]}
    # Customer 3 enters in month 2 and leaves after month 3: its own months end at 2.
    late = _history(spark).union(_history(spark).filter("custKey = 1").withColumns({"custKey": F.lit(3).cast("long"), "dtKey": F.col("dtKey") + 100}))
    lines = panel.sequenced_lines(late)
    months = {s: sorted(r.j for r in line_churn.label_lines(lines, s).filter("churned = 1 and custKey = 3").collect()) for s in found}
    assert months == {"corrected": [3], "as_written": [2, 2]}
    written = {r.custKey: (r.firstdate, r.lastdate, r.currentperiod, r.churned) for r in lifetimes.customer_lifetimes_from_lines(lines, semantics="as_written").collect()}
    assert written == {1: (1, 2, 10, 1), 2: (1, 12, 0, 0), 3: (1, 2, 10, 1)}


def test_line_model_does_not_depend_on_buckets_and_equals_numpy(spark):
    tx = transactions(spark, data_dir("odd"))
    columns = ["custKey", "date", "SKU", "gross", "purchase_seq", "timelag"]
    one, many = (panel.sequenced_lines(tx, bits=b).select(*columns) for b in (0, 6))
    assert one.exceptAll(many).count() == 0 == many.exceptAll(one).count()
    lines = line_churn.label_lines(panel.sequenced_lines(tx))
    model = churn.fit_churn_model(lines)
    rows = churn.model_input(lines).dropna().toPandas()
    expected = numpy_logit(rows[list(churn.FEATURES)].to_numpy(), rows["churned"].to_numpy())[0]
    assert np.allclose([model.intercept, *model.coefficients], expected, rtol=1e-4)
    scored = line_churn.line_churn_model(tx)
    total = lines.count()
    assert scored.count() == total - -(-total * 7 // 10)
