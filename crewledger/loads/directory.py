"""Load a downstream staff directory that uses names as the natural keys of areas, sub-areas and companies."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from crewledger.functions.parsing import as_whole
from crewledger.functions.totals import total
from crewledger.operators.keyed import (
    action_counts,
    get_latest_records,
    union_all,
    upsert,
)
from crewledger.operators.staff import ACTIVE, current_employment_order
from crewledger.schemas import AREAS, EMPLOYEES
from crewledger.session import run_in_parallel, materialize
from crewledger.sources.pages import read_feed, build_string_schema
from crewledger.sources.warehouse import Source, Warehouse, open_transaction
from crewledger.table import Field, Table, fields


class Dimension(NamedTuple):
    """One level of the organisation hierarchy, with its id and name columns in `areas`."""

    label: str
    source_id: str
    source_name: str

    @property
    def table(self) -> Table:
        """The dimension table for this level, with a surrogate key and a name."""
        columns = [
            Field(f"{self.label}_id", "bigint"),
            Field(f"nombre_{self.label}", limit=255),
        ]
        return Table(f"directory_{self.label}", columns, key=[f"{self.label}_id"])


DIMENSIONS = (
    Dimension("area", "id", "name"),
    Dimension("subarea", "second_level_id", "second_level_name"),
    Dimension("empresa", "first_level_id", "first_level_name"),
)

DIRECTORY = Table(
    "directory",
    [
        Field("rut", limit=50, required=True),
        *fields("string", "nombre_completo", "cargo", limit=255),
        *(field for dimension in DIMENSIONS for field in dimension.table.fields),
        Field("activo", "boolean"),
        Field("url_picture"),
    ],
    key=["rut"],
)

KEY_MAP = Table(
    "directory_key_map",
    [
        Field("dimension"),
        Field("source_id", "bigint"),
        Field("name"),
        Field("directory_key", "bigint"),
    ],
    key=["dimension", "source_id"],
)


def directory_store(store: Warehouse, target: str | None = None) -> Warehouse:
    """Return the directory's warehouse, located at `target` or by default in a subfolder of the output."""
    return Warehouse(store.spark, output=target or f"{store.output}/directory_store")


def _unpivot_dimension_names(areas: DataFrame) -> DataFrame:
    dimension_structs = [
        struct(
            lit(dimension.label).alias("dimension"),
            col(dimension.source_id).alias("source_id"),
            col(dimension.source_name).alias("name"),
        )
        for dimension in DIMENSIONS
    ]
    unpivoted_df = areas.dropna(subset=["name"]).select(
        col("id").alias("offered_by"), inline(array(*dimension_structs))
    )
    return unpivoted_df.filter((col("name") != "") & col("source_id").isNotNull())


def read_keys(directory: Warehouse) -> DataFrame:
    """Read the `directory_key` for each `dimension` and `name` from the dimension tables."""
    return union_all(
        directory.read_or_empty(dimension.table)
        .toDF("directory_key", "name")
        .withColumn("dimension", lit(dimension.label))
        for dimension in DIMENSIONS
    )


def assign_surrogate_keys(directory: Warehouse, areas: DataFrame) -> DataFrame:
    """Assign surrogate keys to new names, continuing from each dimension's highest existing key.

    Returns the `name` and `directory_key` for each `dimension` and `source_id`. A source id with
    several names takes the name from the row with the highest area id.
    """
    source_names_df = _unpivot_dimension_names(areas)
    grouped_names = union_all(
        [read_keys(directory), source_names_df.select("dimension", "name")]
    ).groupBy("dimension", "name")
    # Partitioning by dimension is safe: each partition has one row per unit name, regardless of employee count.
    dimension_window = Window.partitionBy("dimension")
    next_key = coalesce(
        F.max("directory_key").over(dimension_window), lit(0)
    ) + row_number().over(
        dimension_window.orderBy(asc_nulls_first("directory_key"), "name")
    )
    distinct_names_df = grouped_names.agg(F.max("directory_key").alias("directory_key"))
    keys_df = materialize(
        distinct_names_df.withColumn(
            "directory_key", coalesce("directory_key", next_key)
        )
    ).rows

    def write_dimension(dimension: Dimension) -> None:
        dimension_df = keys_df.filter(col("dimension") == dimension.label).select(
            "directory_key", "name"
        )
        directory.replace(dimension.table, dimension_df.toDF(*dimension.table.columns))

    run_in_parallel(
        directory.spark,
        *(partial(write_dimension, dimension) for dimension in DIMENSIONS),
    )
    latest_names_df = get_latest_records(
        source_names_df, ["dimension", "source_id"], ["offered_by", "name"]
    )
    return latest_names_df.join(keys_df, ["dimension", "name"]).select(
        "dimension", "source_id", "name", "directory_key"
    )


def _map_areas_to_keys(areas: DataFrame, key_map: DataFrame) -> DataFrame:
    """Return each `source_area` with its surrogate key and name for every dimension, null where unmapped."""
    area_keys_df = areas.select(*(dimension.source_id for dimension in DIMENSIONS))
    for dimension in DIMENSIONS:
        lookup_df = key_map.filter(col("dimension") == dimension.label).select(
            "source_id", "directory_key", "name"
        )
        area_keys_df = area_keys_df.join(
            lookup_df.toDF(dimension.source_id, *dimension.table.columns),
            dimension.source_id,
            "left",
        )
    return area_keys_df.select(
        col("id").alias("source_area"),
        *(name for dimension in DIMENSIONS for name in dimension.table.columns),
    )


def sync_directory(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert employees into the directory by rut, using its surrogate keys, and return it. No rows are deleted."""
    with open_transaction(spark, source) as store, directory_store(
        store, target
    ).update() as directory:
        areas = store.read(AREAS)
        area_keys_df = materialize(
            _map_areas_to_keys(areas, assign_surrogate_keys(directory, areas))
        ).rows
        employees = store.read(EMPLOYEES).dropna(subset=["rut", "name_role"])
        employees = employees.select(
            "id",
            "status",
            "rut",
            col("full_name").alias("nombre_completo"),
            col("name_role").alias("cargo"),
            col("area_id").alias("source_area"),
            (col("status") == ACTIVE).alias("activo"),
            col("picture_url").alias("url_picture"),
        )
        is_mapped = expr(
            " and ".join(
                f"{dimension.label}_id is not null" for dimension in DIMENSIONS
            )
        )
        updates_df = get_latest_records(
            employees.join(area_keys_df.filter(is_mapped), "source_area"),
            ["rut"],
            current_employment_order(),
        )
        merged_df = upsert(
            directory.read_or_empty(DIRECTORY),
            updates_df.select(DIRECTORY.columns),
            DIRECTORY.key,
        )
        # Aggregate before the join: a large area's ids alone compress too well for Spark to split the skewed partition.
        unmapped_df = (
            employees.groupBy("source_area")
            .count()
            .join(area_keys_df.filter(~is_mapped), "source_area")
        )
        (written_df, counts), (skipped_count,) = run_in_parallel(
            spark,
            lambda: directory.replace(DIRECTORY, merged_df, **action_counts()),
            unmapped_df.agg(total("count")).first,
        )
        store.report(
            "sync_directory",
            processed=counts["inserted"] + counts["updated"],
            skipped=skipped_count,
        )
    return written_df.select(DIRECTORY.columns)


def assign_directory_keys(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Assign keys to the names in the stored areas (run 1), then in the saved area pages (run 2); return all keys.

    The mapping from source ids to surrogate keys is written to the directory's `KEY_MAP` table.
    """
    id_columns, name_columns = zip(
        *((dimension.source_id, dimension.source_name) for dimension in DIMENSIONS)
    )
    with open_transaction(spark, source) as store, directory_store(
        store, target
    ).update() as directory:
        existing_df = store.read(AREAS)
        existing_key_map, (incoming_df, _) = run_in_parallel(
            spark,
            lambda: assign_surrogate_keys(directory, existing_df),
            lambda: materialize(
                read_feed(
                    store, "areas", build_string_schema(id_columns + name_columns)
                ).select(*id_columns, *name_columns)
            ),
        )
        incoming_key_map = assign_surrogate_keys(
            directory,
            incoming_df.withColumns({name: as_whole(name) for name in id_columns}),
        )
        directory.replace(
            KEY_MAP, upsert(existing_key_map, incoming_key_map, KEY_MAP.key)
        )
    first_run_df = (
        _unpivot_dimension_names(existing_df)
        .select("dimension", "name", lit(1).alias("added_in_run"))
        .distinct()
    )
    return (
        read_keys(directory)
        .join(first_run_df, ["dimension", "name"], "left")
        .fillna({"added_in_run": 2})
    )
