"""Table definitions: columns, constraints, keys and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# With narrow rows, a key range of this size produces a file of about 100 MB.
DEFAULT_ROWS_PER_RANGE = 4_000_000


@dataclass(frozen=True)
class Field:
    """A column with a Spark SQL type. `limit` is the maximum string length in characters."""

    name: str
    type: str = "string"
    limit: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Table:
    """The schema and storage layout of a named table.

    `filed_by` is a SQL expression that gives a row's partition name. Each partition has its own directory
    and can be overwritten independently. A table with `range_rows` is range-partitioned by key instead, with
    up to about that many rows per range. `alias` overrides the table's name in dead-letter records.
    """

    name: str
    fields: Sequence[Field]
    key: Sequence[str] = ()
    filed_by: str | None = None
    format: str = "parquet"
    alias: str | None = None
    range_rows: int | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame, filed_by: str | None = None) -> Table:
        """Create a table definition from the schema of `df`."""
        return cls(
            name,
            [Field(column, data_type) for column, data_type in df.dtypes],
            filed_by=filed_by,
        )

    @property
    def entity(self) -> str:
        """The name that identifies the table in dead-letter records."""
        return self.alias or self.name

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def row_type(self) -> str:
        """The struct type of a full row."""
        return f"struct<{self.ddl}>"

    @property
    def part(self) -> Column:
        """A column expression for a row's partition name."""
        return F.expr(f"coalesce(cast({self.filed_by} as string), 'unknown')")

    def field(self, name: str) -> Field:
        """Return the definition of the named column."""
        return self.fields[self.columns.index(name)]

    def shape(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the schema: select and cast the declared columns in order, using null for missing ones."""
        input_cols = set(df.columns)
        exprs = [
            f"`{field.name}`" if field.name in input_cols else "null"
            for field in self.fields
        ]
        return df.selectExpr(
            *(
                f"cast({expr} as {field.type}) as `{field.name}`"
                for expr, field in zip(exprs, self.fields)
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that Spark can optimize out of joins and unions."""
        return self.shape(spark.range(1)).limit(0)


def fields(data_type: str, *names: str, limit: int | None = None) -> list[Field]:
    """Create several nullable fields of the same type."""
    return [Field(name, data_type, limit) for name in names]


def name_date_partition_expr(name_col: str, date_col: str) -> str:
    """Build a `filed_by` expression for partitions like `areas-2024-03-01`. Path-unsafe names map to `other`."""
    return f"concat(if({name_col} rlike '^[a-z0-9_]{{1,60}}$', {name_col}, 'other'), '-', date({date_col}))"
