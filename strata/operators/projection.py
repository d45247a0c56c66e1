"""Header normalisation, column selection and declared-schema projection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ColumnCollisionError(ValueError):
    """Two source columns normalise to the same name."""


class MissingColumnsError(ValueError):
    """A stage needs columns that its input does not have."""


def _rename(df: DataFrame, names: list[str]) -> DataFrame:
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ColumnCollisionError(
                f"columns {seen[new]!r} and {old!r} both normalise to {new!r}"
            )
        seen[new] = old
    return df.toDF(*names)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case every column name; inner spaces stay."""
    return _rename(df, [c.strip().lower() for c in df.columns])


def snake_case_headers(df: DataFrame) -> DataFrame:
    """As :func:`normalize_headers`, with each inner space turned into ``_``."""
    return _rename(df, [c.strip().lower().replace(" ", "_") for c in df.columns])


def require_columns(df: DataFrame, columns: Iterable[str], stage: str) -> None:
    """Fail clearly, before any work, when required columns are absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{stage}: input lacks required column(s) {missing}")


def select_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns that exist, in list order; others are dropped."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in columns if c in present])


def conform(df: DataFrame, view: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Project a layer onto a declared view.

    ``view`` lists (output name, SQL expression over ``df``, type); each value is
    converted with ``try_cast`` so a mismatching value becomes NULL rather than
    failing the scan.  A source column that the view needs but ``df`` lacks
    raises instead of silently reading NULL.
    """
    cols = []
    for name, expr, dtype in view:
        cols.append(F.expr(expr).try_cast(dtype).alias(name))
    return df.select(*cols)


def filter_null(df: DataFrame, column: str, keep: bool = True) -> DataFrame:
    """Rows where ``column`` IS NOT NULL (``keep``) or IS NULL (``keep=False``)."""
    c = F.col(column)
    return df.where(c.isNotNull() if keep else c.isNull())


def filter_out_of_range(
    df: DataFrame,
    columns: Sequence[str],
    low: float | None = None,
    high: float | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Rows where any column falls outside [low, high] (or (low, high)).

    NULL never matches by itself, but one failing column is enough.
    """
    conds = []
    for c in columns:
        col = F.col(c)
        if low is not None:
            conds.append(col < low if inclusive else col <= low)
        if high is not None:
            conds.append(col > high if inclusive else col >= high)
    if not conds:
        return df.limit(0)
    cond = conds[0]
    for extra in conds[1:]:
        cond = cond | extra
    return df.where(F.coalesce(cond, F.lit(False)))


def stamp_ingestion_date(df: DataFrame, as_of=None, column: str = "ingestion_date") -> DataFrame:
    """Add the run date (unrelated to crawl time); today in UTC when not given."""
    from strata.clock import run_date

    return df.withColumn(column, F.lit(run_date(as_of)))


def stamp_updated(df: DataFrame, now=None, column: str = "etl_updated_ts") -> DataFrame:
    """Add the run's audit timestamp; one clock value for the whole run."""
    from strata.clock import run_time

    return df.withColumn(column, F.lit(run_time(now)))
