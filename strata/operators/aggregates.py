"""Counts, grouped means, conditional counts, ordering and top-k."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_rows(df: DataFrame, predicate: Column | None = None, name: str = "n") -> DataFrame:
    """One-row count of all rows, or of rows where ``predicate`` is true."""
    agg = F.count(F.lit(1)) if predicate is None else F.count_if(F.coalesce(predicate, F.lit(False)))
    return df.agg(agg.alias(name))


def conditional_count(predicate: Column) -> Column:
    """Rows where ``predicate`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def group_summary(
    df: DataFrame,
    keys: Sequence[str],
    means: Mapping[str, str],
    count_name: str = "total_products",
) -> DataFrame:
    """Row count and NULL-skipping means per group; a NULL key is its own group.

    ``means`` maps output name to input column.  The aggregation is two-phase
    (partial hash aggregation before the shuffle), so hot keys are combined
    map-side.
    """
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs += [F.avg(F.col(src)).alias(out) for out, src in means.items()]
    return df.groupBy(*[F.col(k) for k in keys]).agg(*aggs)


# Decimal places a floating metric is compared at when ranking: means that are
# mathematically equal but differ in the last bits (summation order) tie.
RANK_PLACES = 9


def rank_value(df: DataFrame, metric: str) -> Column:
    """The metric as compared for ranking: floating values rounded to :data:`RANK_PLACES`."""
    dtype = df.schema[metric].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.round(F.col(metric), RANK_PLACES)
    return F.col(metric)


def sort_by_metric(
    df: DataFrame,
    metric: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Metric descending with NULLs last, then tie-break keys ascending with NULLs last.

    Floating metrics are compared at :data:`RANK_PLACES` decimals, so rows
    whose values differ only by floating-point summation order are ordered by
    the tie-break keys.  Returned values are not changed.
    """
    return df.orderBy(
        rank_value(df, metric).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_break]
    )


def top_k(
    df: DataFrame,
    metric: str,
    k: int,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """The ``k`` rows with the largest metric (planned as a single take-ordered step)."""
    return sort_by_metric(df, metric, tie_break).limit(k)
