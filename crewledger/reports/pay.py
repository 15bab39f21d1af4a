"""Payroll reports. All stored payslip headers and line items are counted, including duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    desc,
    expr,
    floor,
    grouping_id,
    lit,
    max_by,
    percentile_approx,
    row_number,
    shiftright,
    when,
)

from crewledger.functions.parsing import round_to_cents
from crewledger.functions.periods import MONTH
from crewledger.functions.text import fold_label, has_text
from crewledger.functions.totals import sum_money, total
from crewledger.operators.keyed import get_latest_records, lookup
from crewledger.operators.staff import select_by_employee_id, with_org_units
from crewledger.schemas import (
    AREAS,
    CONTRIBUTION,
    DEDUCTION,
    EARNING,
    EMPLOYEES,
    SETTLEMENT_ITEMS,
    SETTLEMENTS,
)
from crewledger.session import materialize
from crewledger.sources.warehouse import (
    Source,
    read_table,
    read_tables,
    open_transaction,
)
from crewledger.table import Field, Table, fields

OVERTIME_CODE = "horas_extra"

# Maps each item type to (item codes with a dedicated column, fallback column for all other codes).
PAYROLL_BOOK_COLUMNS = {
    EARNING: (("sueldo_base", "gratificacion", OVERTIME_CODE), "otros_haberes"),
    DEDUCTION: (("pension", "salud", "impuesto"), "otros_descuentos"),
}
PAYROLL_BOOK_OTHER_COLUMN = "otros"

EMPLOYEE_COSTS = Table(
    "employee_costs",
    [
        Field("employee_id", "bigint"),
        Field("pay_period", "date"),
        *fields("string", "empresa", "subarea", "area", "centro_costo", "cargo"),
        Field("payslips", "bigint"),
        *fields(
            "double", "ingreso_bruto", "ingreso_neto", "descuentos", "liquido_a_pagar"
        ),
    ],
    key=["employee_id", "pay_period"],
)

_ORG_LEVELS = ["empresa", "subarea", "area"]


def monthly_pay(settlements: DataFrame) -> DataFrame:
    """Aggregate pay per employee and pay period, which also reduces skew from employees with many payslips."""
    return (
        settlements.filter(col("pay_period").isNotNull())
        .groupBy("employee_id", "pay_period")
        .agg(
            count("*").alias("payslips"),
            *(
                total(name).alias(name)
                for name in ("ingreso_bruto", "ingreso_neto", "liquido_a_pagar")
            ),
            (total("total_descuentos_legales") + total("total_otros_descuentos")).alias(
                "descuentos"
            ),
        )
    )


def get_org_assignments(employees: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each employee's current company, sub-area, area, cost centre and role."""
    assignments = employees.selectExpr(
        "id as employee_id",
        "area_id",
        "cost_center as centro_costo",
        "name_role as cargo",
    )
    return with_org_units(assignments, areas)


def employee_costs(
    settlements: DataFrame, employees: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return monthly pay per known employee, joined to their current assignment from `get_org_assignments`."""
    return (
        monthly_pay(settlements)
        .join(get_org_assignments(employees, areas), "employee_id")
        .select(EMPLOYEE_COSTS.columns)
    )


def refresh_employee_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the table of monthly pay per employee."""
    with open_transaction(spark, source) as warehouse:
        inputs = map(warehouse.read, (SETTLEMENTS, EMPLOYEES, AREAS))
        return warehouse.replace(EMPLOYEE_COSTS, employee_costs(*inputs)).rows


def payroll_cost_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up monthly payroll by area (`level` 3), sub-area (2), company (1) and overall (0)."""
    settlements, employees, areas = read_tables(
        spark, source, SETTLEMENTS, EMPLOYEES, AREAS
    )
    pay_with_area = monthly_pay(settlements).join(
        select_by_employee_id(employees, "area_id"), "employee_id", "left"
    )
    # Each employee belongs to one area, so headcounts are additive across rollup levels.
    area_totals = pay_with_area.groupBy("pay_period", "area_id").agg(
        F.sum("payslips").alias("payslips"),
        count("*").alias("people"),
        F.sum("ingreso_bruto").alias("gross"),
        F.sum("liquido_a_pagar").alias("net_pay"),
    )
    metric_cols = ["payslips", "people", "gross", "net_pay"]
    level = len(_ORG_LEVELS) - bit_count(grouping_id())
    return (
        with_org_units(area_totals, areas)
        .groupingSets(
            [
                ["pay_period", *_ORG_LEVELS[:depth]]
                for depth in range(len(_ORG_LEVELS) + 1)
            ],
            "pay_period",
            *_ORG_LEVELS,
        )
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in metric_cols))
        .select("pay_period", "level", *_ORG_LEVELS, *metric_cols)
    )


def institution_remittances(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the monthly amounts owed to each pension fund, health insurer and lender."""
    items, settlements = read_tables(spark, source, SETTLEMENT_ITEMS, SETTLEMENTS)
    remittance_items = items.filter(
        col("item_type").isin(DEDUCTION, CONTRIBUTION) & has_text("institution")
    )
    payslip_periods = settlements.groupBy("liquidacion_id").agg(
        max_by("pay_period", "id").alias("pay_period")
    )
    # Count distinct employees exactly with bitmaps (64 consecutive IDs per bucket), which shuffles far less than raw IDs.
    bucket = shiftright("employee_id", 6)
    bit_mask = expr("shiftleft(1L, int(employee_id & 63))")
    return (
        lookup(remittance_items, payslip_periods, "liquidacion_id")
        .groupBy(
            "pay_period",
            fold_label("institution").alias("institution"),
            "item_type",
            bucket,
        )
        .agg(
            count("*").alias("lines"),
            bit_count(bit_or(bit_mask)).alias("people"),
            F.sum("amount").alias("amount"),
        )
        .groupBy("pay_period", "institution", "item_type")
        .agg(*(total(name).alias(name) for name in ("lines", "people", "amount")))
    )


def year_to_date_earnings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's monthly gross with its year-to-date total, prior-month value and 3-month moving average."""
    monthly_gross = (
        read_table(spark, source, SETTLEMENTS)
        .filter(col("pay_period").isNotNull())
        .groupBy("employee_id", MONTH.number("pay_period").alias("month"))
        .agg(total("ingreso_bruto").alias("gross"))
    )
    employee_window = Window.partitionBy("employee_id").orderBy("month")
    ytd_window = Window.partitionBy("employee_id", floor(col("month") / 12)).orderBy(
        "month"
    )
    trailing_metrics = monthly_gross.withColumns(
        {
            "previous_gross": F.sum("gross").over(employee_window.rangeBetween(-1, -1)),
            "mean_3_months": avg("gross").over(employee_window.rangeBetween(-2, 0)),
        }
    )
    return trailing_metrics.select(
        "employee_id",
        MONTH.start(col("month")).alias("pay_month"),
        "gross",
        F.sum("gross").over(ytd_window).alias("gross_ytd"),
        "previous_gross",
        "mean_3_months",
    )


def top_overtime_earners(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` employees by overtime pay in each area, breaking ties by lowest ID."""
    items, employees = read_tables(spark, source, SETTLEMENT_ITEMS, EMPLOYEES)
    overtime_totals = (
        items.filter((col("item_code") == OVERTIME_CODE) & col("amount").isNotNull())
        .groupBy("employee_id")
        .agg(
            count("*").alias("lines"),
            sum_money(round_to_cents("amount")).alias("overtime"),
        )
    )
    staff = select_by_employee_id(
        employees.filter(col("area_id").isNotNull()), "area_id", "full_name"
    )
    rank = row_number().over(
        Window.partitionBy("area_id").orderBy(desc("overtime"), "employee_id")
    )
    # Spark applies the rank limit in each task before the shuffle, so a large area does not skew a partition.
    ranked = (
        overtime_totals.join(staff, "employee_id")
        .withColumn("place", rank)
        .filter(col("place") <= top_n)
    )
    return ranked.select(
        "area_id", "place", "employee_id", "full_name", "lines", "overtime"
    )


def payroll_book(spark: SparkSession, source: Source) -> DataFrame:
    """Write the payroll book, partitioned by month, with one row per payslip and one column per pay category."""
    category, categories = lit(PAYROLL_BOOK_OTHER_COLUMN), []
    for item_type, (item_codes, fallback_column) in PAYROLL_BOOK_COLUMNS.items():
        target_column = when(
            col("item_code").isin(*item_codes), col("item_code")
        ).otherwise(fallback_column)
        category = when(col("item_type") == item_type, target_column).otherwise(
            category
        )
        categories += [*item_codes, fallback_column]
    categories.append(PAYROLL_BOOK_OTHER_COLUMN)

    with open_transaction(spark, source) as warehouse:
        header_cols = ["liquidacion_id", "employee_id", "rut", "pay_period"]
        payslips = get_latest_records(
            warehouse.read(SETTLEMENTS).select(*header_cols, "id"),
            ["liquidacion_id"],
            ["id"],
        )
        amounts = (
            warehouse.read(SETTLEMENT_ITEMS)
            .select(
                "liquidacion_id",
                category.alias("concept"),
                round_to_cents("amount").alias("cents"),
            )
            .groupBy("liquidacion_id")
            .agg(
                *(
                    sum_money("cents", col("concept") == name).alias(name)
                    for name in categories
                )
            )
        )
        book = payslips.dropna(subset=["liquidacion_id"]).join(
            amounts, "liquidacion_id", "left"
        )
        book = book.fillna(0, categories).select(*header_cols, *categories)
        return warehouse.replace(
            Table.like("payroll_book", book, "date_format(pay_period, 'yyyy-MM')"), book
        ).rows


def approx_pay_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Estimate monthly gross pay percentiles per company, with a relative rank error of at most `1 / accuracy`."""
    settlements, employees, areas = read_tables(
        spark, source, SETTLEMENTS, EMPLOYEES, AREAS
    )
    percentiles = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
    payslips = settlements.dropna(subset=["pay_period", "ingreso_bruto"])
    quantiles = percentile_approx("ingreso_bruto", list(percentiles.values()), accuracy)
    return (
        with_org_units(
            lookup(
                payslips, select_by_employee_id(employees, "area_id"), "employee_id"
            ),
            areas,
        )
        .groupBy("pay_period", "empresa")
        .agg(
            count("*").alias("payslips"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def approx_frequent_pay_items(
    spark: SparkSession, source: Source, support_denominator: int = 1000
) -> DataFrame:
    """Return the item codes that appear on at least `1 / support_denominator` of payslip lines.

    Counts are exact: with map-side partial aggregation, little more than the long tail of rare codes is shuffled.
    """
    items = read_table(spark, source, SETTLEMENT_ITEMS).filter(
        col("item_code").isNotNull()
    )
    item_counts, metrics = materialize(
        items.groupBy("item_code").agg(count("*").alias("lines")), lines=total("lines")
    )
    frequent_items = item_counts.filter(
        col("lines") * support_denominator >= metrics["lines"]
    )
    return frequent_items.withColumn(
        "total_lines", lit(metrics["lines"]).cast("bigint")
    )
