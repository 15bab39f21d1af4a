"""Predict each employee's risk of leaving within a year."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    least,
    lit,
    log,
    log1p,
    when,
)

from crewledger.clock import DEFAULT_RUN_DATE
from crewledger.functions.text import fold_label
from crewledger.models.features import (
    build_feature_vector,
    add_category_effects,
    years_between,
)
from crewledger.operators.staff import select_by_employee_id
from crewledger.schemas import EMPLOYEES, INCIDENTS
from crewledger.session import materialize
from crewledger.sources.warehouse import Source, open_transaction
from crewledger.table import Table

# Incident type for an absence without notice.
UNEXCUSED_ABSENCE_TYPE = "falta_sin_aviso"

_PRIOR_STRENGTH = 30
_CATEGORY_PRIORS = {"contract": 2, "role": 10}
_RISK_HISTOGRAM_BINS = 1000


def _build_cohort(
    employees: DataFrame, incidents: DataFrame, run_date: date
) -> DataFrame:
    """Return employees active a year before `run_date`, with their features as of then and the attrition label."""
    cutoff = add_months(lit(run_date), -12)
    incident_counts = (
        incidents.filter(
            (col("start_date") < cutoff)
            & (col("start_date") >= add_months(cutoff, -12))
        )
        .groupBy("employee_id")
        .agg(
            count("*").alias("incidents"),
            count_if(col("type_permission") == UNEXCUSED_ABSENCE_TYPE).alias(
                "unexcused"
            ),
        )
    )
    age = years_between("birthday", cutoff)
    active_employees = select_by_employee_id(
        employees.filter(
            (col("active_since") <= cutoff)
            & (coalesce("active_until", cutoff) >= cutoff)
        ),
        coalesce(col("active_until") < run_date, lit(False)).alias("left_within_year"),
        (col("id") % 3 == 0).alias("held_out"),
        years_between("active_since", cutoff).alias("tenure"),
        when(age.between(14, 90), age).alias("age"),
        fold_label("name_role").alias("role"),
        fold_label("contract_type").alias("contract"),
        "base_wage",
    )
    return active_employees.join(incident_counts, "employee_id", "left").fillna(
        0, ["incidents", "unexcused"]
    )


def _fit_and_predict_risk(cohort: DataFrame, n_training_rows: int) -> DataFrame:
    exposure = least("tenure", lit(1)) + 0.25
    numeric_features = [
        log1p("tenure"),
        (col("tenure") < 1).cast("int"),
        (col("age") - 40) / 10,
        log(col("base_wage") / 1e6),
        log1p(col("incidents") / exposure),
        log1p(col("unexcused") / exposure),
    ]
    is_training = ~col("held_out")
    features = build_feature_vector(numeric_features)
    examples = cohort.withColumns(
        {"features": features, "label": col("left_within_year").cast("double")}
    )
    # L2 regularization as a fixed prior on the weights: it stabilizes small cohorts and matters less for large ones.
    estimator = GeneralizedLinearRegression(
        family="binomial",
        regParam=_PRIOR_STRENGTH / n_training_rows,
        predictionCol="risk",
        maxIter=10,
        tol=0.01,
    )
    scored = estimator.fit(examples.filter(is_training)).transform(examples)
    # Take one Newton step on the log odds for each categorical feature.
    risk = col("risk")
    weight = risk * (1 - risk)
    scored = add_category_effects(
        scored,
        _CATEGORY_PRIORS,
        when(is_training, (col("label") - risk) / weight),
        weight,
    )
    return scored.withColumn("risk", risk / (risk + (1 - risk) * exp(-col("effect"))))


def compute_auc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of `risk` against `left_within_year`, or None if either class is absent.

    The AUC is approximated from a histogram, so scores within 0.001 of each other may count as tied.
    """
    is_positive = col("left_within_year")
    histogram = scored.groupBy(floor(col("risk") * _RISK_HISTOGRAM_BINS)).agg(
        count_if(is_positive), count_if(~is_positive)
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )


def attrition_risk(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Train on the past year's attrition and score everyone who was employed at the start of that year.

    The model is a logistic regression on tenure, age, role, contract, wage and prior incidents. Features
    that would leak the label are excluded. Every third id is held out for evaluation.
    """
    is_training = ~col("held_out")
    with open_transaction(spark, source) as store:
        cohort, stats = materialize(
            _build_cohort(store.read(EMPLOYEES), store.read(INCIDENTS), run_date),
            training=count_if(is_training),
            leavers=count_if(is_training & col("left_within_year")),
        )
        if 0 < stats["leavers"] < stats["training"]:
            scored = _fit_and_predict_risk(cohort, stats["training"])
        else:
            scored = cohort.withColumn(
                "risk", lit((stats["leavers"] + 1) / (stats["training"] + 2))
            )
        scored = scored.select("employee_id", "left_within_year", "held_out", "risk")
        scored = store.replace(Table.like("attrition_risk", scored), scored).rows
        auc = compute_auc(scored.filter("held_out"))
        store.report("attrition_risk", trained_on=stats["training"], held_out_auc=auc)
    return scored
