"""Queries paired with the DuckDB SQL that states their result."""

from custlife.operators import baskets, cohorts, explore, lifetimes, movement, panel, ranks, sampling, value
from custlife.plans import ingest
from custlife.plans import queries as Q

CASES = {
    "products_bought_together": (Q.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "cohort_retention": (Q.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    "churn_horizon_check": (Q.churn_horizon_check, movement.CHURN_HORIZON_SQL),
    "customer_base_movement": (Q.customer_base_movement, movement.BASE_MOVEMENT_SQL),
    "rfm_segments": (Q.rfm_segments, ranks.RFM_SEGMENTS_SQL),
    "customer_count": (Q.customer_count, explore.CUSTOMER_COUNT_SQL),
    "top_skus": (Q.top_skus, explore.TOP_SKUS_SQL),
    "top_products_by_count": (Q.top_products_by_count, explore.TOP_PRODUCTS_BY_COUNT_SQL),
    "top_products_by_revenue": (Q.top_products_by_revenue, explore.TOP_PRODUCTS_BY_REVENUE_SQL),
    "customers_by_order_type": (Q.customers_by_order_type, explore.CUSTOMERS_BY_ORDER_TYPE_SQL),
    "lines_by_order_type": (Q.lines_by_order_type, explore.LINES_BY_ORDER_TYPE_SQL),
    "date_range": (Q.date_range, explore.DATE_RANGE_SQL),
    "missing_summary": (Q.missing_summary, explore.MISSING_SUMMARY_SQL),
    "gross_summary": (Q.gross_summary, explore.GROSS_SUMMARY_SQL),
    "parse_date_key": (Q.parse_date_key, panel.PARSE_DATE_KEY_SQL),
    "dated_transactions": (Q.dated_transactions, ingest.DATED_TRANSACTIONS_SQL),
    "panel_monthly": (Q.panel_monthly, panel.PANEL_MONTHLY_SQL),
    "panel_month_week": (Q.panel_month_week, panel.PANEL_MONTH_WEEK_SQL),
    "period_index": (Q.period_index, panel.PERIOD_INDEX_SQL),
    "purchase_sequence": (Q.purchase_sequence, panel.PURCHASE_SEQUENCE_SQL),
    "customer_tenure": (Q.customer_tenure, panel.CUSTOMER_TENURE_SQL),
    "sequenced_panel": (Q.sequenced_panel, panel.SEQUENCED_PANEL_SQL),
    "sequenced_panel_monthly": (Q.sequenced_panel_monthly, panel.SEQUENCED_PANEL_MONTHLY_SQL),
    "filter_since": (Q.filter_since, panel.FILTER_SINCE_SQL),
    "recency_lag": (Q.recency_lag, panel.RECENCY_LAG_SQL),
    "interpurchase_gaps": (Q.interpurchase_gaps, panel.INTERPURCHASE_GAPS_SQL),
    "average_cart": (Q.average_cart, value.AVERAGE_CART_SQL),
    "average_periods": (Q.average_periods, value.AVERAGE_PERIODS_SQL),
    "arithmetic_clv": (Q.arithmetic_clv, value.ARITHMETIC_CLV_SQL),
    "arithmetic_clv_monthly": (Q.arithmetic_clv_monthly, value.ARITHMETIC_CLV_MONTHLY_SQL),
    "customer_lifetimes": (Q.customer_lifetimes, lifetimes.CUSTOMER_LIFETIMES_SQL),
    "customer_lifetimes_as_written": (Q.customer_lifetimes_as_written, lifetimes.CUSTOMER_LIFETIMES_AS_WRITTEN_SQL),
    "customer_lifetimes_monthly": (Q.customer_lifetimes_monthly, lifetimes.CUSTOMER_LIFETIMES_MONTHLY_SQL),
    "customer_lifetimes_from_lines": (Q.customer_lifetimes_from_lines, lifetimes.CUSTOMER_LIFETIMES_FROM_LINES_SQL),
    "interpurchase_stats": (Q.interpurchase_stats, lifetimes.INTERPURCHASE_STATS_SQL),
    "interpurchase_stats_as_written": (Q.interpurchase_stats_as_written, lifetimes.INTERPURCHASE_STATS_AS_WRITTEN_SQL),
    "interpurchase_bands": (Q.interpurchase_bands, lifetimes.INTERPURCHASE_BANDS_SQL),
    "interpurchase_bands_as_written": (Q.interpurchase_bands_as_written, lifetimes.INTERPURCHASE_BANDS_AS_WRITTEN_SQL),
    "label_churn": (Q.label_churn, lifetimes.LABEL_CHURN_SQL),
    "label_churn_as_written": (Q.label_churn_as_written, lifetimes.LABEL_CHURN_AS_WRITTEN_SQL),
    "lifetime_value_counts": (Q.lifetime_value_counts, lifetimes.LIFETIME_VALUE_COUNTS_SQL),
    "remaining_life": (Q.remaining_life, lifetimes.REMAINING_LIFE_SQL),
    "restrict_to_customers": (Q.restrict_to_customers, sampling.RESTRICT_TO_CUSTOMERS_SQL),
    "train_test_split": (Q.train_test_split, sampling.TRAIN_TEST_SPLIT_SQL),
    "first_customers": (Q.first_customers, sampling.FIRST_CUSTOMERS_SQL),
    "discounted_value": (Q.discounted_value, value.DISCOUNTED_VALUE_SQL),
    "discounted_value_as_written": (Q.discounted_value_as_written, value.DISCOUNTED_VALUE_AS_WRITTEN_SQL),
    "ingest_transaction_feed": (Q.ingest_transaction_feed, ingest.INGEST_TRANSACTION_FEED_SQL),
    "quarantine_feed_lines": (Q.quarantine_feed_lines, ingest.QUARANTINE_FEED_LINES_SQL),
    "feed_delivery_audit": (Q.feed_delivery_audit, ingest.FEED_DELIVERY_AUDIT_SQL),
}
