"""Prefilter rows that cannot match a set of join keys, so that the join does not shuffle them.

Intended for key sets that are too large to broadcast directly. The keys are summarized in a blocked
Bloom filter: a table of 64-bit words, where each key sets five bits in a single word. The table has a
bounded size and is broadcast to every executor, where each probe is one lookup in generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from crewledger.session import materialize

# Maximum number of words to broadcast, which takes about 80 MB per executor.
MAX_WORDS = 2**21

# Target and maximum keys per word, giving false positive rates of about 0.5% and 20% respectively.
_USUAL_LOAD, _FULL_LOAD = 4, 16

_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned(_hash, {offset}) & 63))"
    for offset in range(34, 64, 6)
)


def _hash_key(key: Column | str) -> Column:
    return xxhash64((col(key) if isinstance(key, str) else key).cast("bigint"))


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of integer keys, with occasional false positives but no false negatives.

    Null is treated as a regular key. A filter without `words` matches every key.
    """

    words: DataFrame | None = None
    n_words: int = 0

    @classmethod
    def of(cls, rows: DataFrame, key: Column | str, n_keys: int) -> BloomFilter:
        """Build a filter from the keys in `rows`. The estimate `n_keys` affects only the false positive rate.

        If that many keys would saturate even the largest filter, return a no-op filter that matches everything.
        """
        if n_keys > _FULL_LOAD * MAX_WORDS:
            return cls()
        n_words = min(n_keys // _USUAL_LOAD + 1, MAX_WORDS)
        hashes_by_word = rows.select(_hash_key(key).alias("_hash")).groupBy(
            pmod("_hash", lit(n_words)).alias("_word")
        )
        return cls(
            materialize(
                hashes_by_word.agg(bit_or(expr(_BIT_MASK_EXPR)).alias("_bits"))
            ).rows,
            n_words,
        )

    def hits(self, rows: DataFrame, *keys: Column | str) -> DataFrame:
        """Return the rows where any of `keys` may be in the set, without shuffling them."""
        return self._probed(rows, keys).filter("_is_hit").drop("_is_hit")

    def misses(self, rows: DataFrame, *keys: Column | str) -> DataFrame:
        """Return the rows where all of `keys` are definitely absent from the set."""
        return self._probed(rows, keys).filter("not _is_hit").drop("_is_hit")

    def _probed(self, rows: DataFrame, keys: tuple[Column | str, ...]) -> DataFrame:
        if self.words is None:
            return rows.withColumn("_is_hit", lit(True))
        rows = rows.withColumn("_is_hit", lit(False))
        join_condition = expr(f"pmod(_hash, {self.n_words}) = _word")
        is_hit = expr(f"_is_hit or (({_BIT_MASK_EXPR}) & ~coalesce(_bits, 0L)) = 0")
        for key in keys:
            joined = rows.withColumn("_hash", _hash_key(key)).join(
                broadcast(self.words), join_condition, "left"
            )
            rows = joined.withColumn("_is_hit", is_hit).drop("_hash", "_word", "_bits")
        return rows
