"""Customer values kept current between fits of the churn model.

Fitting is the costly part of the projection and its estimates move slowly.
New sales only need the panel and the scores again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from custlife.config import stored
from custlife.operators.churn import ChurnModel, customer_scores, fit_churn_model
from custlife.operators.lifetimes import remaining_life
from custlife.operators.value import score_clv
from custlife.plans.model_store import latest_model, publish_model
from custlife.plans.projection import CLV_COLUMNS, labelled_panel, scored_panel, training_rows


def fit_and_publish(tx: DataFrame, store: str) -> str:
    """Fits the churn model on the training rows of the sales lines ``tx`` and publishes it in ``store``."""
    return publish_model(tx.sparkSession, fit_churn_model(training_rows(tx)), store)


def customer_values(tx: DataFrame, model: ChurnModel) -> DataFrame:
    """The projection's table of customers for ``tx``, scored by a model that was fitted before."""
    scored = scored_panel(stored(labelled_panel(tx), "labelled_panel"), model)
    return score_clv(remaining_life(customer_scores(scored))).select(*CLV_COLUMNS)


def refresh_customer_value(tx: DataFrame, new_lines: DataFrame, store: str) -> DataFrame:
    """Values of all customers of ``tx`` and ``new_lines`` together, by the latest model in ``store``.

    The new lines are further sales, so lines equal to older ones count too.
    """
    return customer_values(tx.unionByName(new_lines.select(*tx.columns)), latest_model(tx.sparkSession, store))
