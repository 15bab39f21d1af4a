"""Range-partition a table by its integer key, so that a merge can skip most partitions.

The source assigns IDs sequentially, and a nightly batch covers recent weeks, so its keys fall in
the last few ranges. Boundaries are set at key quantiles, which keeps ranges balanced however
sparse the IDs are. A range that grows too large is split the next time it is written.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, groupby, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from crewledger.table import Table

MIN_KEY = -(2**63)

# Bounds on the number of ranges per table. A table gets fewer if the ranges would be nearly empty.
MIN_RANGES, MAX_RANGES = 20, 4096
_MIN_ROWS = 16


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, to keep the expression shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges that cover every key. Each is a table partition, named by its lower bound.

    `sizes` holds the row count of each range. Individual counts are estimates, but their sum is exact.
    """

    table: Table
    sizes: Mapping[int, int]

    @classmethod
    def cut(cls, table: Table, df: DataFrame) -> KeyRanges:
        """Compute evenly sized ranges from all rows of a table."""
        return cls(table, {MIN_KEY: 0}).grown({MIN_KEY: df.count()}, df)

    @property
    def rows(self) -> int:
        """The number of rows in the table."""
        return sum(self.sizes.values())

    @property
    def filed(self) -> Table:
        """The table with a partition expression that binary-searches the range bounds."""
        bounds_sql = f"array({', '.join(f'{lower}L' for lower in sorted(self.sizes))})"
        steps_sql = ", ".join(
            str(1 << bit) for bit in reversed(range(len(self.sizes).bit_length()))
        )
        advance_sql = f"(_at, _step) -> if(get({bounds_sql}, _at + _step) <= `{self.table.key[0]}`, _at + _step, _at)"
        return replace(
            self.table,
            filed_by=f"get({bounds_sql}, aggregate(array({steps_sql}), 0, {advance_sql}))",
        )

    @property
    def low(self) -> Column:
        """The lower bound of the range that contains a row's key."""
        return expr(self.filed.filed_by)

    def within(self, lower_bounds: Iterable[int | str]) -> Column:
        """Return a filter for rows in the given ranges, using plain comparisons to allow predicate pushdown."""
        key = col(self.table.key[0])
        selected = set(map(int, lower_bounds))
        all_bounds = sorted(self.sizes)
        predicates = []
        for is_selected, adjacent_ranges in groupby(
            zip_longest(all_bounds, all_bounds[1:]),
            lambda bounds: bounds[0] in selected,
        ):
            if is_selected:
                (lower, *_), (*_, upper) = zip(*adjacent_ranges)
                predicates.append(
                    key >= lower if upper is None else (key >= lower) & (key < upper)
                )
        return _any_of(predicates)

    def without(self, lower_bounds: Collection[str]) -> Column:
        """Return a filter for rows outside the given ranges."""
        return self.within(
            lower for lower in self.sizes if str(lower) not in lower_bounds
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by range, so that each task does not write a file to every partition."""
        return df.withColumn("_low", self.low).hint("rebalance", "_low").drop("_low")

    def grown(self, row_deltas: Mapping[int, int], df: DataFrame) -> KeyRanges:
        """Return the ranges after applying row count changes and splitting any that became too large.

        `df` holds the current rows of the changed ranges. Only its key column is read, and only if a split is needed.
        """
        sizes = Counter(self.sizes)
        sizes.update(row_deltas)
        target_size = max(
            min(sizes.total() / MIN_RANGES, self.table.range_rows),
            sizes.total() / MAX_RANGES,
            _MIN_ROWS,
        )
        split_counts = {
            lower: count
            for lower in sorted(row_deltas)
            if (count := round(sizes[lower] / target_size)) > 1
        }
        if not split_counts:
            return replace(self, sizes=dict(sizes))

        original_bounds, split_sizes = [], []
        for lower, count in split_counts.items():
            size = sizes.pop(lower)
            original_bounds += [lower, *[None] * (count - 1)]
            split_sizes += [(size + i) // count for i in range(count)]
        *offsets, total_rows = accumulate(split_sizes, initial=0)
        fractions = ", ".join(f"{offset / total_rows}D" for offset in offsets)
        accuracy = math.ceil(100 * total_rows / target_size)
        quantiles = expr(
            f"percentile_approx(`{self.table.key[0]}`, array({fractions}), {accuracy})"
        )
        split_points = df.filter(self.within(split_counts)).agg(quantiles).first()[
            0
        ] or [MIN_KEY] * len(split_sizes)

        all_bounds = sorted(self.sizes)
        max_keys = {
            lower: upper - 1
            for lower, upper in zip(all_bounds, [*all_bounds[1:], 2**63])
        }
        for original_bound, split_point, split_size in zip(
            original_bounds, split_points, split_sizes
        ):
            if original_bound is not None:
                lower = split_point = original_bound
            # Quantiles are approximate, so clamp the split point to keep it out of ranges that are not being written.
            sizes[min(max(split_point, lower), max_keys[lower])] += split_size
        return replace(self, sizes=dict(sizes))
