"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the Parquet tables (``tns_lines``, ``tns_feed_lines``,
``value_inputs``, ``cust_lists``).  Jobs that publish a table write it under
the session's shared folder (``spark.checkpoint.dir``) and return the table
as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlife.config import run_dir, stored, table_dir
from custlife.operators import (
    acquisition,
    baskets,
    churn,
    cohorts,
    distributions,
    early_warning,
    evaluation,
    explore,
    lifetimes,
    movement,
    panel,
    periods,
    quantiles,
    ranks,
    sampling,
    value,
)
from custlife.plans import backtest, ingest, line_churn, projection, refresh
from custlife.sources.tables import TRANSACTION_COLUMNS, read_table, transactions

SEED = 42


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions(spark, data_dir)


def _seq(spark, data_dir, grain="month_week"):
    return panel.sequenced_panel(_tx(spark, data_dir), grain)


# Exploration


def customer_count(spark, data_dir):
    """Distinct customers (a NULL customer counts once) and the count with thousands separators."""
    return explore.customer_count(_tx(spark, data_dir))


def top_skus(spark, data_dir):
    """Units sold per SKU, one row per SKU and description, most sold first."""
    return explore.top_skus(_tx(spark, data_dir))


def top_products_by_count(spark, data_dir):
    """Units sold per product line, most first."""
    return explore.top_products_by_count(_tx(spark, data_dir))


def top_products_by_revenue(spark, data_dir):
    """Exact decimal gross per product line, refunds netted, highest first."""
    return explore.top_products_by_revenue(_tx(spark, data_dir))


def customers_by_order_type(spark, data_dir):
    """Distinct customers per order type, most first."""
    return explore.customers_by_order_type(_tx(spark, data_dir))


def lines_by_order_type(spark, data_dir):
    """Sales lines per order type."""
    return explore.lines_by_order_type(_tx(spark, data_dir))


def date_range(spark, data_dir):
    """First and last valid sale date."""
    return explore.date_range(_tx(spark, data_dir))


def missing_summary(spark, data_dir):
    """Missing and present values per transaction column."""
    return explore.missing_summary(_tx(spark, data_dir))


def gross_summary(spark, data_dir):
    """Minimum, interpolated quartiles, mean, maximum and missing count of line gross."""
    return quantiles.numeric_summary(_tx(spark, data_dir), "gross")


def approx_customer_count(spark, data_dir):
    """HyperLogLog++ estimate of distinct customers."""
    return explore.approx_customer_count(_tx(spark, data_dir))


def approx_customers_by_order_type(spark, data_dir):
    """Estimated distinct customers per order type; small counts exact."""
    return explore.approx_customers_by_order_type(_tx(spark, data_dir))


def approx_gross_quantiles(spark, data_dir):
    """One-pass approximate percentiles of line gross."""
    return explore.approx_gross_quantiles(_tx(spark, data_dir))


# Dates and the panel


def parse_date_key(spark, data_dir):
    """Every line with its sale date parsed from the day key."""
    return panel.parse_date_key(_tx(spark, data_dir))


def dated_transactions(spark, data_dir):
    """Publishes the dated lines as a month-partitioned table and returns it."""
    path = table_dir(spark, "dated_transactions")
    ingest.publish_dated_transactions(_tx(spark, data_dir), path)
    cols = [*TRANSACTION_COLUMNS, "date", "year", "month", "week", "ymo"]
    return spark.read.parquet(path).select(*cols).withColumn("ymo", F.col("ymo").cast("date"))


def panel_monthly(spark, data_dir):
    """One row per customer and month: gross and line count."""
    return panel.resample_monthly(_tx(spark, data_dir))


def panel_month_week(spark, data_dir):
    """One row per customer, month and week: gross and line count."""
    return panel.resample_month_week(_tx(spark, data_dir))


def period_index(spark, data_dir):
    """The observed months numbered in time order."""
    return panel.period_index(panel.dated_lines(_tx(spark, data_dir)))


def purchase_sequence(spark, data_dir):
    """Panel rows numbered within each customer's history."""
    return _seq(spark, data_dir).select("custKey", "ymo", "week", "gross", "num_sku", "purchase_seq")


def customer_tenure(spark, data_dir):
    """Panel rows on the global month index and the customer's own month clock."""
    return _seq(spark, data_dir).select("custKey", "ymo", "week", "j", "customer_entry", "lifetime_seq")


def sequenced_panel(spark, data_dir):
    """The sequenced month-week panel used by the lifetime and churn jobs."""
    return _seq(spark, data_dir).select(
        "custKey", "ymo", "week", "gross", "num_sku", "j", "purchase_seq", "customer_entry", "lifetime_seq"
    )


def sequenced_panel_monthly(spark, data_dir):
    """The sequenced customer-by-month panel."""
    return _seq(spark, data_dir, "month").select(
        "custKey", "ymo", "gross", "num_sku", "j", "purchase_seq", "customer_entry", "lifetime_seq"
    )


def sequenced_lines(spark, data_dir):
    """Raw lines sequenced per customer without resampling."""
    return panel.sequenced_lines(_tx(spark, data_dir)).select(
        "custKey", "SKU", "gross", "date", "ymo", "j", F.col("purchase_seq").cast("int"), "customer_entry", "lifetime_seq"
    )


def filter_since(spark, data_dir, start="2017-02-02"):
    """The sequenced panel from a start date on, sequences kept from the full history."""
    return panel.filter_since(_seq(spark, data_dir), start).select(
        "custKey", "ymo", "week", "gross", "num_sku", "j", "purchase_seq", "lifetime_seq"
    )


def recency_lag(spark, data_dir):
    """Months since the customer's previous active month, per panel row."""
    return panel.recency_lag(_seq(spark, data_dir)).select("custKey", "ymo", "week", "j", "timelag")


def interpurchase_gaps(spark, data_dir):
    """Gaps in weeks between a customer's consecutive active weeks, on a running clock."""
    return panel.interpurchase_gaps(_seq(spark, data_dir)).select("custKey", "ymo", "week", "clock", "lweek", "diff")


# Baseline value


def average_cart(spark, data_dir):
    """Mean panel-row gross: the cart size of the baseline value."""
    return value.average_cart(panel.resample_month_week(_tx(spark, data_dir)))


def average_periods(spark, data_dir):
    """Mean number of active periods per customer."""
    return value.average_periods(panel.resample_month_week(_tx(spark, data_dir)))


def arithmetic_clv(spark, data_dir):
    """Baseline value: average cart x purchases per period x average periods."""
    return value.arithmetic_clv(panel.resample_month_week(_tx(spark, data_dir)))


def arithmetic_clv_monthly(spark, data_dir):
    """The baseline value on the customer-by-month panel."""
    return value.arithmetic_clv(panel.resample_monthly(_tx(spark, data_dir)))


# Lifetimes


def customer_lifetimes(spark, data_dir):
    """Per customer: lifetime, frequency, spend, recency and the pseudo-churn flag."""
    return lifetimes.customer_lifetimes(_seq(spark, data_dir), "corrected")


def customer_lifetimes_as_written(spark, data_dir):
    """Lifetimes with the literal formulas (relative last month against an absolute today)."""
    return lifetimes.customer_lifetimes(_seq(spark, data_dir), "as_written")


def customer_lifetimes_monthly(spark, data_dir):
    """Lifetimes on the customer-by-month panel."""
    return lifetimes.customer_lifetimes(_seq(spark, data_dir, "month"), "corrected")


def customer_lifetimes_from_lines(spark, data_dir):
    """Lifetimes from raw lines, counting active months as purchases."""
    lines = panel.dated_lines(_tx(spark, data_dir))
    lines = lines.join(F.broadcast(panel.period_index(lines)), "ymo")
    return lifetimes.customer_lifetimes_from_lines(lines)


def customer_lifetimes_from_lines_as_written(spark, data_dir):
    """Lifetimes from raw lines with the literal formulas: own months against an absolute today."""
    return lifetimes.customer_lifetimes_from_lines(panel.sequenced_lines(_tx(spark, data_dir)), semantics="as_written")


def interpurchase_stats(spark, data_dir):
    """Lifetime on a running week clock plus mean and spread of interpurchase gaps."""
    return lifetimes.interpurchase_stats(_seq(spark, data_dir), "corrected")


def interpurchase_stats_as_written(spark, data_dir):
    """Interpurchase statistics on the week-of-year clock that wraps each January."""
    return lifetimes.interpurchase_stats(_seq(spark, data_dir), "as_written")


def interpurchase_bands(spark, data_dir):
    """Expected interpurchase period with a 95% band per purchase count."""
    return lifetimes.interpurchase_bands(lifetimes.interpurchase_stats(_seq(spark, data_dir), "corrected"))


def interpurchase_bands_as_written(spark, data_dir):
    """The bands from week-of-year gaps."""
    return lifetimes.interpurchase_bands(lifetimes.interpurchase_stats(_seq(spark, data_dir), "as_written"))


def label_churn(spark, data_dir):
    """The labelled panel: churn on a churned customer's last active month, with recency."""
    out = lifetimes.label_churn(_seq(spark, data_dir), "corrected")
    return out.select("custKey", "ymo", "week", "j", "lifetime_seq", "gross", "timelag", "churned")


def label_churn_as_written(spark, data_dir):
    """Labels joined as the literal formulas do (absolute month against relative month)."""
    out = lifetimes.label_churn(_seq(spark, data_dir), "as_written")
    return out.select("custKey", "ymo", "week", "j", "lifetime_seq", "gross", "timelag", "churned")


def lifetime_value_counts(spark, data_dir):
    """Customers per value of recency and of lifetime."""
    return lifetimes.lifetime_value_counts(lifetimes.customer_lifetimes(_seq(spark, data_dir), "corrected"))


def remaining_life(spark, data_dir):
    """Remaining lifetime per customer from the mean lifetime."""
    lt = lifetimes.customer_lifetimes(_seq(spark, data_dir), "corrected")
    return lifetimes.remaining_life(lt).select("custKey", "lifetime", "est_lifetime", "remain_life")


# Sampling


def sample_customers(spark, data_dir, n=30000, seed=SEED):
    """A reproducible uniform sample of distinct customers."""
    return sampling.sample_customers(_tx(spark, data_dir), n, seed)


def restrict_to_customers(spark, data_dir, list_name="retention_q1"):
    """The whole history of the customers on one analyst list."""
    lists = read_table(spark, data_dir, "cust_lists")
    chosen = lists.filter(F.col("list_name") == list_name).select("custKey")
    return sampling.restrict_to_customers(_tx(spark, data_dir), chosen)


def sampled_customer_history(spark, data_dir, n=30000, seed=SEED):
    """The complete history of a uniform sample of customers."""
    return sampling.sampled_customer_history(_tx(spark, data_dir), n, seed)


def sample_rows(spark, data_dir, n=1000, seed=SEED):
    """An exact-size reproducible sample of lines without replacement."""
    return sampling.sample_rows(_tx(spark, data_dir), n, seed)


def train_test_split(spark, data_dir, seed=SEED):
    """The exact 70/30 split of the month-week panel by seeded md5 tag."""
    return sampling.train_test_split(panel.resample_month_week(_tx(spark, data_dir)), 0.70, seed).select(
        "custKey", "ymo", "week", "is_train"
    )


def first_customers(spark, data_dir, n=1000):
    """The first customers of the customer summary in key order."""
    lt = lifetimes.customer_lifetimes(_seq(spark, data_dir), "corrected")
    return sampling.first_customers(lt.select("custKey", "npurchases", "mupurchase", "histvalue"), n)


def cohort_retention(spark, data_dir):
    """Active customers and value to date by joining month, for each month since."""
    return cohorts.cohort_retention(panel.resample_monthly(_tx(spark, data_dir)))


def churn_horizon_check(spark, data_dir):
    """For each horizon: customers idle for longer, and how many of them came back."""
    return movement.horizon_check(panel.resample_monthly(_tx(spark, data_dir)))


def customer_base_movement(spark, data_dir):
    """Month by month, how many customers joined, came back and lapsed."""
    return movement.base_movement(panel.resample_monthly(_tx(spark, data_dir)))


def rfm_segments(spark, data_dir):
    """Every customer's recency, frequency and money, each scored from 1 to 5 by rank."""
    return ranks.rfm_scores(lifetimes.customer_lifetimes(_seq(spark, data_dir), "corrected"))


# Value formula


def _value_inputs(spark, data_dir):
    return read_table(spark, data_dir, "value_inputs")


def discounted_value(spark, data_dir):
    """The discounted value of each value scenario."""
    return value.discounted_value(_value_inputs(spark, data_dir)).select("scenario_id", "value")


def discounted_value_as_written(spark, data_dir):
    """The discounted value with the countdown loop for a zero or negative life."""
    return value.discounted_value(_value_inputs(spark, data_dir), semantics="as_written").select("scenario_id", "value")


# The churn model and the projection


def _projection(spark, data_dir, grain="month_week", semantics="corrected"):
    return projection.clv_projection(_tx(spark, data_dir), grain, semantics, SEED)


def fit_churn_model(spark, data_dir):
    """The fitted churn model's coefficients."""
    return churn.coefficient_table(spark, _projection(spark, data_dir).model)


def churn_model_summary(spark, data_dir):
    """Coefficients with standard errors, z and p values, deviances and AIC."""
    return churn.churn_model_summary(spark, _projection(spark, data_dir).model)


def predict_churn_test(spark, data_dir):
    """Churn scores and classes for the held-out panel rows."""
    p = _projection(spark, data_dir)
    return p.test_scores.select(
        "custKey",
        "ymo",
        "week",
        "timelag",
        "lifetime_seq",
        F.col("gross").cast("double").alias("gross"),
        "churned",
        "yhat",
        "churn_pred",
    )


_PANEL_SCORES = ("custKey", "ymo", "week", "j", "churned", "yhat", "churn_pred", "alive_pr", "alive_pr_rescale")


def score_panel(spark, data_dir):
    """Churn scores for every panel row and the rescaled probability of staying."""
    return _projection(spark, data_dir).scored.select(*_PANEL_SCORES)


def score_panel_saved_model(spark, data_dir):
    """The panel scored by the model that a finished run of the projection saved."""
    path = _projection(spark, data_dir).model_path
    return projection.score_with_saved_model(_tx(spark, data_dir), path).select(*_PANEL_SCORES)


def final_scores(spark, data_dir):
    """Each customer's latest scored panel row."""
    return _projection(spark, data_dir).finals


def final_scores_as_written(spark, data_dir):
    """Each customer's 'final' row by highest week of year."""
    p = _projection(spark, data_dir)
    return churn.final_scores(p.scored, "as_written")


def attach_final_scores(spark, data_dir):
    """Each customer's lifetime row with its final scored row."""
    p = _projection(spark, data_dir)
    return p.attached.select(
        "custKey",
        "lifetime",
        "mupurchase",
        "histvalue",
        "churned",
        "ymo",
        "week",
        "final_churned",
        "yhat",
        "alive_pr_rescale",
    )


_SCORE_COLUMNS = ("custKey", "mupurchase", "lifetime", "est_lifetime", "remain_life", "alive_pr_rescale", "clv_hat")


def score_clv(spark, data_dir):
    """Projected future value for every customer."""
    return _projection(spark, data_dir).clv.select(*_SCORE_COLUMNS)


def score_clv_sample(spark, data_dir, n=1000, seed=SEED):
    """Projected values of a uniform sample of customers, each with its own key."""
    scored = _projection(spark, data_dir).clv.select(*_SCORE_COLUMNS)
    return value.score_clv_sample(scored, n, seed)


def clv_projection(spark, data_dir):
    """The whole predictive value job: one value per customer."""
    return projection.clv_table(_projection(spark, data_dir))


def clv_projection_as_written(spark, data_dir):
    """The predictive value job with the literal formulas."""
    return projection.clv_table(_projection(spark, data_dir, semantics="as_written"))


def clv_projection_monthly(spark, data_dir):
    """The predictive value job on the customer-by-month panel."""
    return projection.clv_table(_projection(spark, data_dir, grain="month"))


def clv_summary(spark, data_dir):
    """Minimum, quartiles, mean, maximum and missing count of the projected values."""
    return quantiles.numeric_summary(projection.clv_table(_projection(spark, data_dir)), "clv_hat")


def score_histograms(spark, data_dir):
    """Bin counts of recency, churn scores, survival scores and projected values."""
    p = _projection(spark, data_dir)
    # Each histogram reads its input twice (range, then bins) and three
    # inputs serve several histograms, so keep the derived tables.
    scored = stored(p.scored.select("yhat", "alive_pr", "alive_pr_rescale"), "scores")
    finals = stored(p.finals.select((1 - F.col("yhat")).alias("alive_pr"), "alive_pr_rescale"), "scores")
    clv = stored(p.clv.select("clv_hat"), "scores")
    return distributions.histograms(
        [
            ("timelag", p.labelled, "timelag"),
            ("yhat_test", p.test_scores, "yhat", 30),
            ("yhat", scored, "yhat"),
            ("alive_pr", scored, "alive_pr"),
            ("alive_pr_rescale", scored, "alive_pr_rescale"),
            ("final_alive_pr", finals, "alive_pr"),
            ("final_alive_pr_rescale", finals, "alive_pr_rescale"),
            ("clv_hat", clv, "clv_hat"),
        ]
    )


def churn_model_evaluation(spark, data_dir):
    """How well the churn model ranks and classifies the held-out panel rows, at both thresholds."""
    scores = stored(_projection(spark, data_dir).test_scores.select("yhat", "churned"), "test_scores")
    return evaluation.evaluate_scores(scores, ("0.020", "0.023"))


def clv_backtest(spark, data_dir, cutoff="2018-01-01"):
    """Values projected as of a date against the spending of the next twelve months.

    Also writes the report by decile of expected value beside the customers.
    """
    path = run_dir(spark, "clv_backtest")
    backtest.backtest(_tx(spark, data_dir), cutoff).write.parquet(f"{path}/customers")
    customers = spark.read.parquet(f"{path}/customers")
    backtest.decile_report(customers).write.parquet(f"{path}/deciles")
    return customers


def refresh_customer_value(spark, data_dir):
    """Every customer's value after the new feed deliveries, by a churn model fitted before them."""
    store = run_dir(spark, "churn_models")
    refresh.fit_and_publish(_tx(spark, data_dir), store)
    return refresh.refresh_customer_value(_tx(spark, data_dir), ingest_transaction_feed(spark, data_dir), store)


def value_by_acquisition(spark, data_dir):
    """Churn, past spend and projected value by the order type of the first purchase."""
    return acquisition.value_by_acquisition(_tx(spark, data_dir), _projection(spark, data_dir).clv)


def customers_in_period(spark, data_dir):
    """Distinct customers of every run of months by order type, from stored monthly summaries."""
    return periods.customers_in_period(stored(periods.monthly_customers(_tx(spark, data_dir)), "monthly_customers"))


def products_bought_together(spark, data_dir):
    """Pairs of product lines on the same day's basket, and how far beyond chance."""
    return baskets.products_bought_together(stored(baskets.distinct_baskets(_tx(spark, data_dir)), "baskets"))


def churn_early_warning(spark, data_dir):
    """Customers not yet silent, with their risk of buying nothing in the next eight months."""
    return early_warning.early_warning(stored(early_warning.snapshots(_tx(spark, data_dir)), "snapshots"))


def winback_targets(spark, data_dir, list_name="winback_trial"):
    """Customers overdue for a purchase and not yet on the list, most valuable first."""
    stats = lifetimes.interpurchase_stats(_seq(spark, data_dir), "corrected")
    listed = read_table(spark, data_dir, "cust_lists").filter(F.col("list_name") == list_name)
    return acquisition.winback_targets(stats, lifetimes.interpurchase_bands(stats), _projection(spark, data_dir).clv, listed)


def line_churn_model(spark, data_dir):
    """The line-grain churn job: scored held-out lines."""
    return line_churn.line_churn_model(_tx(spark, data_dir))


def line_churn_model_as_written(spark, data_dir):
    """The line-grain churn job with the literal label formula."""
    return line_churn.line_churn_model(_tx(spark, data_dir), "as_written")


# The landing feed


def _feed(spark, data_dir):
    return read_table(spark, data_dir, "tns_feed_lines")


def _ingested(spark, data_dir):
    out = run_dir(spark, "feed_ingest")
    return ingest.run_feed_ingest(_feed(spark, data_dir), out)


def ingest_transaction_feed(spark, data_dir):
    """Runs the feed ingest and returns the typed transactions table."""
    return spark.read.parquet(_ingested(spark, data_dir)["transactions"])


def quarantine_feed_lines(spark, data_dir):
    """Runs the feed ingest and returns the rejected lines with their reason."""
    return spark.read.parquet(_ingested(spark, data_dir)["quarantine"])


def feed_delivery_audit(spark, data_dir):
    """Runs the feed ingest and returns the per-file delivery audit."""
    return spark.read.parquet(_ingested(spark, data_dir)["audit"])


# The named queries: every public function defined in this module.
__all__ = [
    n for n, v in list(globals().items())
    if callable(v) and getattr(v, "__module__", None) == __name__ and not n.startswith("_")
]
