from datetime import datetime

import pytest

from crewledger import Warehouse
from crewledger.plans.catalog import publish_sql_catalog
from crewledger.plans.nightly import daily_hr_run
from crewledger.schemas import SETTLEMENT_ITEMS
from crewledger.session import (
    MAX_CONCURRENT_WRITERS,
    MAX_CONCURRENT_WRITERS_KEY,
    enable_concurrent_writers,
)
from tests.support import make_df, plans_run, values


def lines(num_years):
    """Build line items whose partition changes with every row.

    Each item appears twice, and one has neither a payslip ID nor a date.
    """
    dated_items = [
        {
            "id": n,
            "liquidacion_id": n,
            "create_at": datetime(2023 - n % num_years, 5, 1),
        }
        for n in range(3 * num_years)
    ]
    return [*dated_items, {"id": -1}] * 2


def filter_item_write_plans(plans):
    return [
        plan for plan in plans if "WriteFiles" in plan and "/settlement_items/" in plan
    ]


@pytest.fixture(autouse=True)
def plain_session(spark):
    spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
    yield
    spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)


def test_nightly_run_copies_history_without_sorting(spark, warehouse):
    store = warehouse(settlement_items=lines(3))
    expected = values(store.read(SETTLEMENT_ITEMS))
    with plans_run(spark) as plans:
        daily_hr_run(spark, store)
    assert filter_item_write_plans(plans) and not any(
        "Sort [part#" in plan for plan in plans
    )
    assert (
        values(Warehouse(spark, output=store.output).read(SETTLEMENT_ITEMS)) == expected
    )


def test_rows_are_partitioned_correctly_when_partitions_exceed_writer_limit(
    spark, tmp_path
):
    def copy_and_read(dir_name):
        store = Warehouse(spark, {"settlement_items": input_df}, tmp_path / dir_name)
        store.take_over(SETTLEMENT_ITEMS)
        return values(
            store.read(SETTLEMENT_ITEMS).selectExpr(
                "*", "split_part(input_file_name(), '/', -2) as part"
            )
        )

    input_df = make_df(
        spark, SETTLEMENT_ITEMS, lines(MAX_CONCURRENT_WRITERS + 3)
    ).coalesce(1)
    with plans_run(spark) as plans:
        sorted_write_rows = copy_and_read("sorted")
    assert "Sort [part#" in filter_item_write_plans(plans)[0]
    enable_concurrent_writers(spark)
    assert copy_and_read("unsorted") == sorted_write_rows


def test_existing_concurrent_writer_limit_is_not_overridden(spark):
    spark.conf.set(MAX_CONCURRENT_WRITERS_KEY, 0)
    enable_concurrent_writers(spark)
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"


def test_catalog_profiles_history_copied_without_sorting(spark, warehouse):
    with plans_run(spark) as plans:
        profile_df = publish_sql_catalog(spark, warehouse(settlement_items=lines(3)))
    assert filter_item_write_plans(plans) and not any(
        "Sort [part#" in plan for plan in plans
    )
    payslip_id_stats_df = profile_df.filter(
        "relation = 'settlement_items' and column_name = 'liquidacion_id'"
    )
    assert values(payslip_id_stats_df, "stage", "row_count", "filled") == [
        ("after", 20, 18),
        ("before", 20, 18),
    ]
