"""The predictive lifetime-value job: sales lines to one value per customer.

Stages:

1. sequenced panel (resample, month index, customer windows);
2. lifetimes per customer and churn labels on the panel;
3. exact 70/30 split by seeded tag; logistic fit on the training rows;
4. scores for every panel row, rescaled to a probability of staying;
5. each customer's final scored row joined to its lifetime;
6. remaining life and the discounted future value ``clv_hat``.

The labelled panel is stored before the fit, because the fit passes over
it once per iteration and scoring reads it again.  The fitted model is saved
next to the run's other outputs and loaded back for scoring.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlife.config import run_dir, stored
from custlife.functions.columns import check_semantics
from custlife.operators.churn import (
    ChurnModel,
    classify_churn,
    fit_churn_model,
    predict_churn,
    rescale_alive,
    customer_scores,
    final_scores,
)
from custlife.operators.lifetimes import customer_lifetimes, label_churn, remaining_life
from custlife.operators.panel import panel_keys, sequenced_panel
from custlife.operators.sampling import train_test_split
from custlife.operators.value import score_clv

TEST_THRESHOLD = 0.02
PANEL_THRESHOLD = 0.023


@dataclass
class Projection:
    """The stages of one run of the projection job."""

    panel: DataFrame  # sequenced panel
    labelled: DataFrame  # + churned, timelag, is_train (stored)
    lifetimes: DataFrame
    model: ChurnModel  # as fitted, with its training summary
    model_path: str  # where it is saved, for score_with_saved_model
    test_scores: DataFrame
    scored: DataFrame
    finals: DataFrame
    attached: DataFrame
    clv: DataFrame


def labelled_panel(tx: DataFrame, grain: str = "month_week", semantics: str = "corrected") -> DataFrame:
    """The sequenced panel with churn labels and ``timelag``."""
    return label_churn(sequenced_panel(tx, grain), semantics, grain=grain)


def split_panel(panel: DataFrame, grain: str = "month_week", semantics: str = "corrected", seed: int = 42, ratio: float = 0.70) -> DataFrame:
    """The labelled panel, stored, with ``is_train`` by the exact seeded split."""
    return train_test_split(label_churn(panel, semantics, grain=grain), ratio, seed, ("custKey", *panel_keys(grain)))


def training_rows(tx: DataFrame) -> DataFrame:
    """The rows of the labelled panel that the churn model is fitted on."""
    return split_panel(sequenced_panel(tx)).filter(F.col("is_train") == 1)


def scored_panel(labelled: DataFrame, model: ChurnModel) -> DataFrame:
    """Churn scores, classes and the rescaled probability of staying for every row of a labelled panel."""
    return rescale_alive(classify_churn(predict_churn(model, labelled), PANEL_THRESHOLD))


def clv_projection(
    tx: DataFrame,
    grain: str = "month_week",
    semantics: str = "corrected",
    seed: int = 42,
    ratio: float = 0.70,
    model_path: str | None = None,
) -> Projection:
    """Runs the job on sales lines ``tx``; returns every stage."""
    check_semantics(semantics)
    spark = tx.sparkSession
    panel = sequenced_panel(tx, grain)
    # The split stores the labelled panel (with its tags) before the fit.
    labelled = split_panel(panel, grain, semantics, seed, ratio)

    fitted = fit_churn_model(labelled.filter(F.col("is_train") == 1))
    path = model_path or os.path.join(run_dir(spark, "churn_model"), "model")
    fitted.save(path)
    saved = ChurnModel.load(path, fitted.features)

    test = labelled.filter(F.col("is_train") == 0)
    test_scores = classify_churn(predict_churn(saved, test), TEST_THRESHOLD)
    scored = scored_panel(labelled, saved)
    finals = final_scores(scored, semantics, grain)
    lifetimes = customer_lifetimes(labelled, semantics)
    # Lifetimes and final rows in one aggregate over the scored panel; the
    # same rows as attach_final_scores(lifetimes, finals), without the join.
    attached = customer_scores(scored, semantics, grain)
    clv = score_clv(remaining_life(attached), semantics)
    return Projection(panel, labelled, lifetimes, fitted, path, test_scores, scored, finals, attached, clv)


def score_with_saved_model(
    tx: DataFrame, model_path: str, grain: str = "month_week", semantics: str = "corrected"
) -> DataFrame:
    """The panel of sales lines ``tx`` scored by a model that an earlier run saved; nothing is fitted."""
    model = ChurnModel.load(model_path)
    # Rescaling passes over the scores twice.
    labelled = stored(labelled_panel(tx, grain, semantics), "labelled_panel")
    return scored_panel(labelled, model)


CLV_COLUMNS = (
    "custKey",
    "mupurchase",
    "histvalue",
    "lifetime",
    "alive_pr_rescale",
    "est_lifetime",
    "remain_life",
    "clv_hat",
)


def clv_table(p: Projection) -> DataFrame:
    """One row per customer: spend, lifetime, survival score, remaining life and ``clv_hat``."""
    return p.clv.select(*CLV_COLUMNS)
