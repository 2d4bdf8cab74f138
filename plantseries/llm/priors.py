"""Empirical Bayes priors over nested groups, such as hosts and their sections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.llm.expressions import array_literal, array_sum, let
from plantseries.operators.joins import join_lookup
from plantseries.storage.scratch import materialize

_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e9


def with_group_priors(
    df: DataFrame, levels: Sequence[str], n_classes: int, split_by: Sequence[str]
) -> DataFrame:
    """Add leave-one-out class priors to each row for every level of a group hierarchy.

    ``df`` must have class probabilities in the array column ``shares``, and the non-null key columns ``levels``,
    ordered from coarse to fine. The result has ``global_prior`` and a ``<level>_prior`` for each level. A level's prior
    is the mean of the row's group, shrunk towards the parent level's prior, which is weighted by a pseudo-count. The
    pseudo-count is estimated from the data: large if the level's groups are similar, and small if they differ.

    Each row is excluded from its own priors, so its evidence is not counted twice. All totals use partial
    aggregation, and skewed groups are salted by ``split_by`` when the totals are joined back.
    """
    row_stats = df.select(
        *levels,
        F.lit(1).alias("n"),
        F.col("shares").alias("sums"),
        _squared_norm("shares").alias("squares"),
    )
    leaf_stats = materialize(_aggregate_group_stats(row_stats, levels, n_classes))
    (global_stats,) = _aggregate_group_stats(leaf_stats, [], n_classes).collect()
    global_sums = array_literal([total or 0.0 for total in global_stats.sums], "double")
    uniform_prior = array_literal([1 / n_classes] * n_classes, "double")
    df = df.withColumn(
        "global_prior",
        _shrink_to_prior(
            global_sums, F.lit(global_stats.n or 1), uniform_prior, _MIN_STRENGTH
        ),
    )

    prior_col = "global_prior"
    for depth, level in enumerate(levels, start=1):
        keys = list(levels[:depth])
        group_stats = (
            leaf_stats
            if depth == len(levels)
            else _aggregate_group_stats(leaf_stats, keys, n_classes)
        )
        prior = _shrink_to_prior(
            F.col("sums"),
            F.col("n"),
            F.col(prior_col),
            _estimate_prior_strength(group_stats, keys[:-1], n_classes),
        )
        prior_col = f"{level}_prior"
        df = join_lookup(df, group_stats.drop("squares"), keys, split_by=split_by)
        df = df.withColumn(prior_col, prior).drop("n", "sums")
    return df


def softmax(logits: Column) -> Column:
    """Convert an array of logits to probabilities."""

    def shifted_exp(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_value: F.transform(
                values, lambda value: F.exp(value - max_value)
            ),
        )

    def normalize(values: Column) -> Column:
        return let(
            array_sum(values, 0.0),
            lambda total: F.transform(values, lambda value: value / total),
        )

    return let(let(logits, shifted_exp), normalize)


def _shrink_to_prior(sums: Column, n: Column, prior: Column, strength: float) -> Column:
    leave_one_out_sums = F.zip_with(
        sums,
        "shares",
        lambda total, row_share: F.greatest(total - row_share, F.lit(0.0)),
    )
    return F.zip_with(
        leave_one_out_sums,
        prior,
        lambda observed, expected: (observed + strength * expected)
        / (n - 1 + strength),
    )


def _estimate_prior_strength(
    group_stats: DataFrame, parent_keys: Sequence[str], n_classes: int
) -> float:
    """Estimate the ratio of within-group variance to the variance between sibling groups by the method of moments."""
    parent_stats = _aggregate_group_stats(
        group_stats,
        parent_keys,
        n_classes,
        F.count("*").alias("n_groups"),
        F.sum(_squared_norm("sums") / F.col("n")).alias("explained"),
        F.sum(F.pow("n", 2)).alias("size_squares"),
    )
    (anova,) = parent_stats.agg(
        F.sum(F.col("squares") - F.col("explained")).alias("within"),
        F.sum(F.col("n") - F.col("n_groups")).alias("within_freedom"),
        F.sum(F.col("explained") - _squared_norm("sums") / F.col("n")).alias("between"),
        F.sum(F.col("n_groups") - 1).alias("between_freedom"),
        F.sum(F.col("n") - F.col("size_squares") / F.col("n")).alias("weight"),
    ).collect()
    if not anova.within_freedom or not anova.between_freedom:
        return _MAX_STRENGTH
    within_var = anova.within / anova.within_freedom
    between_var = (anova.between - anova.between_freedom * within_var) / anova.weight
    return (
        min(max(within_var / between_var, _MIN_STRENGTH), _MAX_STRENGTH)
        if between_var > 0
        else _MAX_STRENGTH
    )


def _aggregate_group_stats(
    partial_stats: DataFrame, keys: Sequence[str], n_classes: int, *extra_aggs: Column
) -> DataFrame:
    sums = F.array(*[F.sum(F.col("sums")[index]) for index in range(n_classes)])
    return partial_stats.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        sums.alias("sums"),
        F.sum("squares").alias("squares"),
        *extra_aggs,
    )


def _squared_norm(array_col: str) -> Column:
    return array_sum(F.transform(array_col, lambda value: value * value), 0.0)
