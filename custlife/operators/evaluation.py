"""How well churn scores rank and classify customers who are known to have churned or not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlife.config import stored
from custlife.operators.ranks import totals_below


def ranking_auc(scored: DataFrame, score: str = "yhat", label: str = "churned") -> DataFrame:
    """One row with ``auc``: the share of pairs of a churned and another row that ``score`` puts in order.

    Equal scores count half; ``auc`` is NULL without such pairs.  The rows are
    reduced to counts for each score, and a churned row then needs only the
    number of other rows with a lower score.
    """
    by_score = scored.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("churned_rows"), F.count_if(F.col(label) == 0).alias("other_rows")
    )
    ranked = totals_below(stored(by_score, "scores"), score, ["other_rows"])
    # Twice the number of pairs in order, as a whole number.
    in_order = F.sum(F.col("churned_rows").cast("decimal(19,0)") * (2 * F.col("other_rows_below") + F.col("other_rows")))
    pairs = F.sum("churned_rows").cast("double") * F.sum("other_rows")
    return ranked.agg((in_order.cast("double") / F.nullif(2 * pairs, F.lit(0.0))).alias("auc"))


def evaluate_scores(scored: DataFrame, thresholds: Sequence[str], score: str = "yhat", label: str = "churned") -> DataFrame:
    """One row for each threshold: what it catches and misses, with ``auc`` and ``brier`` of all scores.

    A row is predicted churned when its score is above the threshold.  Rows
    without a score are left out.  Precision and recall are NULL where nothing
    was predicted or nothing had churned.  ``scored`` is read twice.
    """
    judged = scored.filter(F.col(score).isNotNull()).select(score, label)
    churned, measures = F.col(label) == 1, []
    for i, threshold in enumerate(thresholds):
        above = F.col(score) > F.lit(float(threshold))
        cells = {"tp": above & churned, "fp": above & ~churned, "fn": ~above & churned, "tn": ~above & ~churned}
        measures += [F.count_if(cell).alias(f"{name}_{i}") for name, cell in cells.items()]
    error = F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier")
    one = judged.agg(*measures, error).crossJoin(F.broadcast(ranking_auc(judged, score, label)))
    rows = [
        F.struct(F.lit(threshold).cast("decimal(4,3)").alias("threshold"), *[F.col(f"{n}_{i}").alias(n) for n in ("tp", "fp", "fn", "tn")])
        for i, threshold in enumerate(thresholds)
    ]
    return one.select(F.inline(F.array(*rows)), "auc", "brier").select(
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision_value"),
        F.try_divide("tp", F.col("tp") + F.col("fn")).alias("recall_value"),
        "auc",
        "brier",
    )
