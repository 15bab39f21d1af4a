"""Estimate expected wages to identify employees whose pay is an outlier for their role."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    log1p,
    percentile_approx,
    when,
)

from crewledger.clock import DEFAULT_RUN_DATE
from crewledger.functions.text import fold_label
from crewledger.models.features import (
    build_feature_vector,
    add_category_effects,
    years_between,
)
from crewledger.operators.staff import select_by_employee_id, is_active, with_org_units
from crewledger.schemas import AREAS, EMPLOYEES
from crewledger.session import materialize
from crewledger.sources.warehouse import Source, open_transaction
from crewledger.table import Table

_FREE_TEXT_CATEGORIES = ("name_role", "contract_type", "degree")
_MAX_CAREER_YEARS = 70
_PRIOR_STRENGTH = 0.05
# Role gets a weak prior: a single wage is informative about a role, but much less so about the other categories.
_CATEGORY_PRIORS = {"name_role": 0.05, "contract_type": 5, "empresa": 5, "degree": 10}


def _fit_and_predict_wage(
    employees: DataFrame, n_training_rows: int, median: Column
) -> DataFrame:
    """Add `expected_wage`. Category effects are fitted twice: to isolate the tenure effect, then controlling for it."""
    tenure = when(col("tenure") < _MAX_CAREER_YEARS, col("tenure"))
    target = when(
        ~col("held_out") & (col("base_wage") > 0), log(col("base_wage") / median)
    )
    employees = employees.withColumn(
        "features", build_feature_vector([tenure, log1p(tenure)])
    )
    training = add_category_effects(
        employees.filter(target.isNotNull()), _CATEGORY_PRIORS, target, lit(1.0)
    )
    estimator = LinearRegression(
        regParam=_PRIOR_STRENGTH / n_training_rows,
        standardization=False,
        solver="normal",
    )
    model = estimator.fit(training.withColumn("label", target - col("effect")))
    predictions = add_category_effects(
        model.transform(employees),
        _CATEGORY_PRIORS,
        target - col("prediction"),
        lit(1.0),
    )
    return predictions.withColumn(
        "expected_wage", median * exp(col("prediction") + col("effect"))
    )


def expected_wage(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each active employee's base wage and the expected wage for their role, tenure and company.

    The model is additive in log wage and excludes gender and nationality. Every fifth id is held
    out to evaluate the model against a baseline that always predicts the median.
    """
    wage = col("base_wage")
    expected = col("expected_wage")
    training_wage = when(~col("held_out") & (wage > 0), wage)
    held_out_wage = when(col("held_out") & (wage > 0), wage)
    with open_transaction(spark, source) as store:
        employee_features = select_by_employee_id(
            with_org_units(
                store.read(EMPLOYEES).filter(is_active()), store.read(AREAS)
            ),
            "base_wage",
            (col("id") % 5 == 0).alias("held_out"),
            years_between("active_since", lit(run_date)).alias("tenure"),
            *(fold_label(name).alias(name) for name in _FREE_TEXT_CATEGORIES),
            "empresa",
        )
        employees, stats = materialize(
            employee_features,
            training=count(training_wage),
            varies=F.min(training_wage) < F.max(training_wage),
            median=percentile_approx(training_wage, 0.5),
        )
        median = lit(float(stats["median"] or 1))
        if stats["varies"]:
            predictions = _fit_and_predict_wage(employees, stats["training"], median)
        else:
            predictions = employees.withColumn("expected_wage", median)
        predictions = predictions.select(
            "employee_id",
            wage,
            "held_out",
            expected,
            (wage / expected).alias("wage_ratio"),
        )
        predictions, metrics = store.replace(
            Table.like("expected_wage", predictions),
            predictions,
            held_out_error=avg(F.abs(held_out_wage - expected)),
            error_of_median=avg(F.abs(held_out_wage - median)),
        )
        store.report("expected_wage", trained_on=stats["training"], **metrics)
    return predictions
