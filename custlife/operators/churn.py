"""The logistic pseudo-churn model and the scored panel.

The model is MLlib's ``GeneralizedLinearRegression`` (binomial family, logit
link, no penalty): iteratively reweighted least squares, where each
iteration is one distributed aggregate of a 4 x 4 normal-equation system and
the driver only solves that small system.  Scoring is a Column expression of
the four coefficients, so it runs in whole-stage codegen and gives NULL
wherever a feature is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlife.functions.columns import check_semantics, null_safe_join

FEATURES = ("timelag", "lifetime_seq", "gross")
INTERCEPT = "(Intercept)"


@dataclass
class ChurnModel:
    """A fitted churn model: the MLlib model and its feature names."""

    model: GeneralizedLinearRegressionModel
    features: tuple[str, ...]

    @property
    def intercept(self) -> float:
        return float(self.model.intercept)

    @property
    def coefficients(self) -> list[float]:
        return [float(c) for c in self.model.coefficients]

    def save(self, path: str) -> None:
        """Writes the model for later scoring (overwriting ``path``)."""
        self.model.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str, features: Sequence[str] = FEATURES) -> "ChurnModel":
        return cls(GeneralizedLinearRegressionModel.load(path), tuple(features))


def model_input(panel: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """The label and features as doubles."""
    return panel.select(
        F.col("churned").cast("double").alias("churned"), *[F.col(f).cast("double").alias(f) for f in features]
    )


def fit_churn_model(
    train: DataFrame, features: Sequence[str] = FEATURES, max_iter: int = 25, tol: float = 1e-8
) -> ChurnModel:
    """Unpenalised logistic regression of ``churned`` on ``features`` with an intercept.

    Rows with a NULL feature are left out.  An empty or one-class training
    set raises ``ValueError``.  Persist ``train`` first: the fit makes one
    pass per iteration.
    """
    data = model_input(train, features).dropna()
    check = data.agg(F.count(F.lit(1)).alias("n"), F.min("churned").alias("lo"), F.max("churned").alias("hi")).first()
    if check["n"] == 0:
        raise ValueError("the churn model has no training rows")
    if check["lo"] == check["hi"]:
        raise ValueError(f"the churn model needs both classes; every training row has churned = {check['lo']:.0f}")
    assembled = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip").transform(data)
    # Each iteration passes over the training rows; keep the assembled vectors.
    assembled = assembled.select("churned", "features").persist(StorageLevel.MEMORY_AND_DISK)
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", regParam=0.0, maxIter=max_iter, tol=tol, labelCol="churned"
    )
    try:
        return ChurnModel(glm.fit(assembled), tuple(features))
    finally:
        assembled.unpersist()


def coefficient_table(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """One row per term: ``term`` and ``estimate``, intercept first."""
    rows = [(INTERCEPT, model.intercept)] + list(zip(model.features, model.coefficients))
    return spark.createDataFrame(rows, "term string, estimate double")


def churn_model_summary(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Estimates with standard errors, z and p values, deviances, degrees of freedom and AIC.

    MLlib lists the intercept last in its summary arrays; here it comes first.
    """
    s = model.model.summary
    se = list(s.coefficientStandardErrors)
    z = list(s.tValues)
    p = list(s.pValues)
    terms = list(model.features) + [INTERCEPT]
    est = model.coefficients + [model.intercept]
    order = [len(terms) - 1] + list(range(len(terms) - 1))
    rows = [
        (
            terms[i],
            float(est[i]),
            float(se[i]),
            float(z[i]),
            float(p[i]),
            float(s.nullDeviance),
            float(s.deviance),
            int(s.residualDegreeOfFreedomNull),
            int(s.residualDegreeOfFreedom),
            float(s.aic),
        )
        for i in order
    ]
    schema = (
        "term string, estimate double, std_error double, z_value double, p_value double, "
        "null_deviance double, residual_deviance double, df_null bigint, df_residual bigint, aic double"
    )
    return spark.createDataFrame(rows, schema)


def churn_probability(model: ChurnModel) -> Column:
    """``1 / (1 + exp(-(b0 + sum b_i x_i)))`` as a Column; NULL with any NULL feature."""
    eta = F.lit(model.intercept)
    for f, b in zip(model.features, model.coefficients):
        eta = eta + F.lit(b) * F.col(f).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def predict_churn(model: ChurnModel, df: DataFrame) -> DataFrame:
    """Adds ``yhat``, the modelled churn probability."""
    return df.withColumn("yhat", churn_probability(model))


def classify_churn(scored: DataFrame, threshold: float) -> DataFrame:
    """Adds ``churn_pred = yhat > threshold`` as 0/1 (NULL with ``yhat``)."""
    return scored.withColumn("churn_pred", (F.col("yhat") > F.lit(threshold)).cast("int"))


def rescale_alive(scored: DataFrame) -> DataFrame:
    """Adds ``alive_pr = 1 - yhat`` and its min-max rescaling to [0, 1].

    The smallest and largest ``alive_pr`` over all rows come from a one-row
    aggregate, cross-joined by broadcast; a constant column rescales to 0.5.
    """
    s = scored.withColumn("alive_pr", F.lit(1.0) - F.col("yhat"))
    rng = s.agg(F.min("alive_pr").alias("__lo"), F.max("alive_pr").alias("__hi"))
    s = s.crossJoin(F.broadcast(rng))
    rescaled = (
        F.when(F.col("alive_pr").isNull(), F.lit(None).cast("double"))
        .when(F.col("__hi") == F.col("__lo"), F.lit(0.5))
        .otherwise((F.col("alive_pr") - F.col("__lo")) / (F.col("__hi") - F.col("__lo")))
    )
    return s.withColumn("alive_pr_rescale", rescaled).drop("__lo", "__hi")


FINAL_COLUMNS = ("custKey", "ymo", "week", "j", "churned", "timelag", "yhat", "alive_pr_rescale")


def final_scores(scored: DataFrame, semantics: str = "corrected", grain: str = "month_week") -> DataFrame:
    """Each customer's final scored row.

    ``corrected``: the latest ``(ymo, week)`` row.  ``as_written``: the row
    with the highest week of year whatever the year, the later ``ymo`` among
    ties.  At the month grain both take the latest ``ymo``.  Computed as a
    ``max`` of a struct per customer, a partial aggregate rather than a sort
    of each customer's rows.
    """
    check_semantics(semantics)
    if grain == "month":
        order = ["ymo"]
    elif semantics == "corrected":
        order = ["ymo", "week"]
    else:
        order = ["week", "ymo"]
    carried = [c for c in FINAL_COLUMNS if c != "custKey" and c in scored.columns]
    rest = [c for c in carried if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("__best")
    out = scored.groupBy("custKey").agg(best)
    return out.select("custKey", *[F.col(f"__best.{c}").alias(c) for c in carried])


def attach_final_scores(lifetimes: DataFrame, finals: DataFrame, semantics: str = "corrected") -> DataFrame:
    """Each customer's lifetime row with its final scored row.

    ``corrected`` joins on ``custKey`` only and keeps the final row's label
    as ``final_churned``.  ``as_written`` also equates the customer's churn
    flag with the final row's label, as a natural join on every shared
    column does, so a churned customer whose last row carries label 0 finds
    no match and gets NULL scores.
    """
    check_semantics(semantics)
    f = finals.withColumnRenamed("churned", "final_churned")
    if semantics == "corrected":
        return null_safe_join(lifetimes, f, ["custKey"], "left")
    r = f.withColumnRenamed("custKey", "__fk")
    cond = lifetimes["custKey"].eqNullSafe(r["__fk"]) & (lifetimes["churned"] == r["final_churned"])
    return lifetimes.join(r, cond, "left").drop("__fk")


def customer_scores(
    scored: DataFrame, semantics: str = "corrected", grain: str = "month_week", horizon: int = 8
) -> DataFrame:
    """Each customer's lifetime row and final scored row, in one aggregate.

    Gives the same rows as ``attach_final_scores(customer_lifetimes(...),
    final_scores(...))`` but with a single shuffle by customer and no join:
    the lifetime statistics and the final row (a ``max`` of a struct) are
    computed side by side.  ``as_written`` keeps the final row only when its
    label equals the customer's churn flag, as the natural join does.
    """
    check_semantics(semantics)
    clock = "j" if semantics == "corrected" else "lifetime_seq"
    if grain == "month":
        order = ["ymo"]
    elif semantics == "corrected":
        order = ["ymo", "week"]
    else:
        order = ["week", "ymo"]
    carried = [c for c in ("ymo", "week", "j", "churned", "timelag", "yhat", "alive_pr_rescale") if c in scored.columns]
    rest = [c for c in carried if c not in order]
    per = scored.groupBy("custKey").agg(
        F.min(clock).cast("int").alias("firstdate"),
        F.max(clock).cast("int").alias("lastdate"),
        F.count(F.lit(1)).alias("npurchases"),
        F.try_divide(F.sum("gross").cast("double"), F.count("gross")).alias("mupurchase"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(28,2)").alias("histvalue"),
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("__final"),
        *([F.max("n_months").cast("int").alias("__today")] if "n_months" in scored.columns else []),
    )
    if "__today" not in per.columns:
        per = per.crossJoin(F.broadcast(scored.agg(F.max("j").cast("int").alias("__today"))))
    cp = (F.col("__today") - F.col("lastdate")).cast("int")
    per = per.select(
        "custKey",
        "firstdate",
        "lastdate",
        (F.col("lastdate") - F.col("firstdate") + 1).cast("int").alias("lifetime"),
        cp.alias("currentperiod"),
        "npurchases",
        "mupurchase",
        "histvalue",
        (cp > horizon).cast("int").alias("churned"),
        "__final",
    )
    keep = F.lit(True) if semantics == "corrected" else (F.col("__final.churned") == F.col("churned"))
    finals = []
    for c in carried:
        name = "final_churned" if c == "churned" else c
        finals.append(F.when(keep, F.col(f"__final.{c}")).alias(name))
    return per.select(*[c for c in per.columns if c != "__final"], *finals)
