"""Joins between a large, possibly skewed table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantseries.session import (
    estimate_input_bytes,
    is_small,
    shuffle_partitions,
    small_input_bytes,
)
from plantseries.storage.scratch import materialize, materialize_with_metrics

# Salt buckets are smaller than partitions, so two that hash to the same partition do not overload it.
_SALT_BUCKETS_PER_PARTITION = 4
# Caps the filter at about a million 64-bit words, regardless of the lookup's size.
BLOOM_FILTER_BITS = 1 << 26


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its files are small. Otherwise a join shuffles it as usual."""
    return F.broadcast(df) if is_small(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner joins and all left join types."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_sparse(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    bloom_bits: int = BLOOM_FILTER_BITS,
) -> DataFrame:
    """Join large rows, such as full texts, to a materialized lookup that matches only some of them.

    Supports inner joins and all left join types. A small lookup is broadcast. Otherwise, only a fixed-size,
    single-hash Bloom filter of its keys is broadcast. Rows rejected by the filter have no match and are never
    shuffled. The rest are joined exactly, so the filter size does not affect the result, but the filter stops helping
    once the lookup has about ``bloom_bits`` keys. ``df`` may be read twice.
    """
    keys = list(keys)
    keeps_unmatched = {
        "inner": False,
        "left_semi": False,
        "left": True,
        "left_anti": True,
    }[how]
    if df.select(keys).dtypes != lookup.select(keys).dtypes:
        raise ValueError(
            "The keys must have the same types on both sides, or equal ones would hash differently."
        )
    if is_small(lookup):
        return df.join(F.broadcast(lookup), keys, how)

    candidates, unmatched = _split_by_bloom_filter(df, lookup, keys, bloom_bits)
    joined = candidates.join(lookup, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keeps_unmatched
        else joined
    )


def bloom_prefilter(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop most rows whose key is not in ``lookup``, without shuffling ``df``.

    False positives may remain, so an exact join must follow.
    """
    bloom_bits = _bloom_filter_size(df, lookup, keys)
    return _split_by_bloom_filter(df, lookup, keys, bloom_bits)[0] if bloom_bits else df


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys large enough to skew a partition, with the number of salt buckets each needs as ``_lanes``.

    Only a few keys per partition can exceed the bucket size, so the result is bounded and is marked for broadcast.
    """
    key_counts, metrics = materialize_with_metrics(
        df.groupBy(*keys).count(), total=F.sum("count")
    )
    bucket_size = (metrics["total"] or 1) / (
        _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )
    bucket_counts = key_counts.select(
        *keys, F.ceil(F.col("count") / bucket_size).alias("_lanes")
    )
    return F.broadcast(bucket_counts.filter("_lanes > 1"))


class LookupJoiner:
    """Joins a possibly skewed DataFrame to any number of lookup tables.

    A lookup has few rows per key, and is broadcast if it is known to be small. Otherwise each hot key
    is salted: its rows are distributed across salt buckets by a hash of ``split_by``, and its lookup
    rows are replicated to every bucket. Key counts are computed at most once.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        split_by: Sequence[str] = ("ts",),
        null_safe: bool = False,
    ):
        self._rows = df
        self._keys = list(keys)
        self._split_by = split_by
        self._join = join_null_safe if null_safe else type(df).join
        self._hot_keys: DataFrame | None = None

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``lookup`` using an inner, left or left-semi join."""
        return self.join_sized(_materialize_lookup(lookup), how)

    def join_sized(self, lookup: DataFrame, how: str) -> DataFrame:
        """Join to a lookup that is already materialized or known to be small."""
        if is_small(lookup):
            return self._join(self._rows, F.broadcast(lookup), self._keys, how)

        n_buckets = F.coalesce("_lanes", F.lit(1))
        salted = self._with_lanes(self._rows).withColumn(
            "_salt", F.pmod(F.xxhash64(*self._split_by), n_buckets)
        )
        replicated = self._with_lanes(lookup).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        return self._join(
            salted.drop("_lanes"),
            replicated.drop("_lanes"),
            [*self._keys, "_salt"],
            how,
        ).drop("_salt")

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        if self._hot_keys is None:
            self._hot_keys = find_hot_keys(self._rows, self._keys)
        return self._join(df, self._hot_keys, self._keys, "left")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    split_by: Sequence[str] = ("ts",),
    null_safe: bool = False,
    sparse: bool = False,
) -> DataFrame:
    """Join ``df`` to a single lookup table using ``LookupJoiner``.

    Set ``sparse`` if many rows have no match. As in ``join_sparse``, most unmatched rows then skip the shuffle.
    """
    lookup = _materialize_lookup(lookup)
    if (
        not sparse
        or is_small(lookup)
        or not (bloom_bits := _bloom_filter_size(df, lookup, keys))
    ):
        return LookupJoiner(df, keys, split_by, null_safe).join_sized(lookup, how)
    candidates, unmatched = _split_by_bloom_filter(df, lookup, keys, bloom_bits)
    joined = LookupJoiner(candidates, keys, split_by, null_safe).join_sized(lookup, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def _materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup unless it is known to be small.

    Its actual size is only known once it is materialized, and may be far smaller than its source tables.
    """
    return lookup if is_small(lookup) else materialize(lookup)


def _bloom_filter_size(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> int:
    """Return the filter size in bits: two per stored byte of the lookup, capped so that it can be broadcast.

    Return 0 if the key types differ, because equal keys would hash differently.
    """
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        return 0
    return min(
        2 * estimate_input_bytes(lookup),
        8 * small_input_bytes(df.sparkSession),
        BLOOM_FILTER_BITS,
    )


def _split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], bloom_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup`` and rows that definitely do not."""
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(bloom_bits))
    position_cols = {
        "_word": F.shiftright(bit_index, 6),
        "_bit": (bit_index % 64).cast("int"),
    }
    bloom_filter = (
        lookup.withColumns(position_cols)
        .groupBy("_word")
        .agg(F.expr("bit_or(shiftleft(1L, _bit)) as _bits"))
    )
    probed = df.withColumns(position_cols).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.expr("bit_get(nvl(_bits, 0L), _bit) = 1")
    return probed.filter(may_match).drop(*position_cols, "_bits"), probed.filter(
        ~may_match
    ).drop(*position_cols, "_bits")
