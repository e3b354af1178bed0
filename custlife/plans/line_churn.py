"""The line-grain churn job: the churn model on raw lines, without resampling.

Lines are sequenced per customer (:func:`custlife.operators.panel.sequenced_lines`,
which never runs a window over one customer's lines), the label goes on the lines of a churned customer's last
active month, and an exact 70/30 split by seeded tag feeds the logistic
fit.  The output is the scored test lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlife.functions.columns import check_semantics
from custlife.operators.churn import classify_churn, fit_churn_model, predict_churn
from custlife.operators.lifetimes import HORIZON
from custlife.operators.panel import sequenced_lines
from custlife.operators.sampling import flag_smallest, hash_tag

TEST_THRESHOLD = 0.02


def label_lines(lines: DataFrame, semantics: str = "corrected", horizon: int = HORIZON) -> DataFrame:
    """Adds ``churned`` to sequenced lines, from columns they already have.

    ``corrected``: 1 on the lines of a churned customer's last active month.
    ``as_written``: the flag and the label use the customer's largest
    ``lifetime_seq`` in place of its last ``j``.
    """
    check_semantics(semantics)
    last = F.col("customer_last")
    if semantics == "as_written":
        last = last - F.col("customer_entry") + 1
    churned = (F.col("n_months") - last > horizon) & (F.col("j") == last)
    return lines.withColumn("churned", churned.cast("int"))


def line_churn_model(tx: DataFrame, semantics: str = "corrected", seed: int = 42, ratio: float = 0.70) -> DataFrame:
    """Scored test lines: sequence, label, split, fit, score at ``TEST_THRESHOLD``.

    Output columns: ``custKey, date, ymo, j, purchase_seq, lifetime_seq,
    timelag, gross, churned, is_train, yhat, churn_pred`` for the test lines.
    """
    lines = label_lines(sequenced_lines(tx), semantics)
    lines = lines.select("custKey", "date", "ymo", "j", "purchase_seq", "lifetime_seq", "timelag", "gross", "churned")
    # (custKey, purchase_seq) identifies a line, so the tag orders lines totally.
    split = flag_smallest(
        lines, hash_tag(seed, "custKey", "purchase_seq"), fraction=ratio, flag="is_train",
        tiebreak=("custKey", "purchase_seq"),
    )
    model = fit_churn_model(split.filter(F.col("is_train") == 1))
    test = split.filter(F.col("is_train") == 0)
    return classify_churn(predict_churn(model, test), TEST_THRESHOLD)
