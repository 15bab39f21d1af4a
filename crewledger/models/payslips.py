"""Detect payslips that are anomalous relative to the employee's own history or to their role."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from crewledger.clock import PAID_DAYS_PER_MONTH
from crewledger.functions.text import fold_label
from crewledger.functions.totals import total
from crewledger.operators.keyed import lookup
from crewledger.operators.staff import select_by_employee_id
from crewledger.schemas import EARNING, EMPLOYEES, SETTLEMENT_ITEMS, SETTLEMENTS
from crewledger.session import materialize
from crewledger.sources.warehouse import Source, read_tables

# Payslip features and the minimum scale of each. Without this floor, a small raise would be flagged
# as an anomaly wherever pay never varies.
_FEATURE_MIN_SCALES = {
    "gross_pay": 0.10,
    "deduction_share": 0.05,
    "variable_share": 0.05,
    "lines_gap": 0.02,
}

# Interdecile range (10th to 90th percentile) of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563

# With fewer payslips than this, an employee's median could itself be the outlier.
_MIN_HISTORY_PAYSLIPS = 3

_PERCENTILE_ACCURACY = 1000
_OUTPUT_COLUMNS = (
    "liquidacion_id",
    "employee_id",
    "pay_period",
    "cerrada",
    "ingreso_bruto",
)


def _build_features(
    settlements: DataFrame, items: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return one row of features per settlement. Gross pay is normalized to a full month and log-scaled."""
    is_variable = ~col("income_type").eqNullSafe("fijo")
    earning_totals = (
        items.filter(col("item_type") == EARNING)
        .groupBy("liquidacion_id")
        .agg(
            total("amount").alias("earned"),
            total("amount", is_variable).alias("variable"),
        )
    )
    roles = select_by_employee_id(employees, fold_label("name_role").alias("role"))
    gross, earned, legal_deductions, other_deductions = (
        coalesce(name, lit(0))
        for name in (
            "ingreso_bruto",
            "earned",
            "total_descuentos_legales",
            "total_otros_descuentos",
        )
    )
    days_worked = col("dias_trabajados")
    share_worked = when(
        days_worked > 0, least(days_worked / PAID_DAYS_PER_MONTH, lit(1))
    )
    return lookup(
        lookup(settlements, earning_totals, "liquidacion_id"), roles, "employee_id"
    ).select(
        col("id").alias("settlement_id"),
        *_OUTPUT_COLUMNS,
        coalesce("role", lit("")).alias("role"),
        asinh(gross / share_worked).alias("gross_pay"),
        try_divide(legal_deductions + other_deductions, gross).alias("deduction_share"),
        try_divide("variable", earned).alias("variable_share"),
        try_divide(gross - earned, greatest(F.abs(gross), F.abs(earned))).alias(
            "lines_gap"
        ),
    )


def _compute_median_deviations(payslips: DataFrame) -> DataFrame:
    """Center each feature on the employee's median, falling back to the role's median if history is too short."""
    medians = {
        feature: percentile_approx(feature, 0.5, _PERCENTILE_ACCURACY)
        for feature in _FEATURE_MIN_SCALES
    }
    employee_medians = payslips.groupBy("employee_id").agg(
        *(
            when(count(feature) >= _MIN_HISTORY_PAYSLIPS, median).alias(
                f"own_{feature}"
            )
            for feature, median in medians.items()
        )
    )
    role_medians = payslips.groupBy("role").agg(
        *(median.alias(f"role_{feature}") for feature, median in medians.items())
    )
    return (
        lookup(lookup(payslips, employee_medians, "employee_id"), role_medians, "role")
        .withColumns(
            {
                feature: col(feature) - coalesce(f"own_{feature}", f"role_{feature}")
                for feature in _FEATURE_MIN_SCALES
            }
        )
        .select(payslips.columns)
    )


def _robust_scale(feature: str) -> Column:
    deciles = percentile_approx(feature, [0.1, 0.9], _PERCENTILE_ACCURACY)
    return greatest(
        (deciles[1] - deciles[0]) / _INTERDECILE_RANGE_SIGMAS,
        lit(_FEATURE_MIN_SCALES[feature]),
    )


def payslip_anomaly_scores(
    spark: SparkSession, source: Source, threshold: float = 5.0
) -> DataFrame:
    """Score each payslip by its largest absolute robust z-score, and report that feature as `reason`.

    The features are gross pay, the shares of deductions and of variable pay, and the discrepancy between
    the header and its line items. Z-scores use the role's robust standard deviation. `needs_review` is
    true when the score is at least `threshold`.
    """
    payslips = materialize(
        _build_features(
            *read_tables(spark, source, SETTLEMENTS, SETTLEMENT_ITEMS, EMPLOYEES)
        )
    ).rows
    deviations = materialize(_compute_median_deviations(payslips)).rows
    role_scales = deviations.groupBy("role").agg(
        *(
            _robust_scale(feature).alias(f"spread_{feature}")
            for feature in _FEATURE_MIN_SCALES
        )
    )
    z_scores = {
        feature: col(feature) / col(f"spread_{feature}")
        for feature in _FEATURE_MIN_SCALES
    }
    top_anomaly = greatest(
        *(
            struct(
                F.abs(z_scores[feature]).alias("score"), lit(feature).alias("reason")
            )
            for feature in _FEATURE_MIN_SCALES
        )
    )
    score = coalesce(top_anomaly["score"], lit(0.0))
    return lookup(deviations, role_scales, "role").select(
        "settlement_id",
        *_OUTPUT_COLUMNS,
        "role",
        *(z_score.alias(f"{feature}_z") for feature, z_score in z_scores.items()),
        score.alias("score"),
        when(score > 0, top_anomaly["reason"]).alias("reason"),
        (score >= threshold).alias("needs_review"),
    )
