"""Data-quality checks that run as one aggregation.

A :class:`Check` is a name, an aggregate giving the observed count, and a pass
rule on that count.  :func:`run_checks` evaluates a whole suite in a single
scan (optionally per group, e.g. per snapshot date or landed file) and returns
one ``(check, observed, passed)`` row per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.aggregates import conditional_count


@dataclass(frozen=True)
class Check:
    name: str
    observed: Callable[[], Column]
    passes: Callable[[Column], Column]
    # Row-level rule for quarantine; None for table-level checks.
    row_rule: Callable[[], Column] | None = None


def check_min_rows(n: int = 100, name: str = "row_count_min_100") -> Check:
    """At least ``n`` rows."""
    return Check(name, lambda: F.count(F.lit(1)), lambda o: o >= F.lit(n))


def check_not_null(column: str, name: str | None = None) -> Check:
    """No NULL in ``column``."""
    def rule() -> Column:
        return F.col(column).isNull()

    return Check(name or f"no_null_{column}", lambda: conditional_count(rule()), lambda o: o == 0, rule)


def check_positive(*columns: str, name: str = "positive_prices") -> Check:
    """No row with any of ``columns`` at or below zero; NULL alone passes."""

    def rule() -> Column:
        cond = None
        for c in columns:
            term = F.col(c) <= F.lit(0.0)
            cond = term if cond is None else (cond | term)
        return F.coalesce(cond, F.lit(False))

    return Check(name, lambda: conditional_count(rule()), lambda o: o == 0, rule)


def check_between(column: str, low: float, high: float, name: str | None = None) -> Check:
    """``column`` within [low, high]; NULL passes."""
    def rule() -> Column:
        return F.coalesce(~F.col(column).between(low, high), F.lit(False))

    return Check(name or f"{column}_range", lambda: conditional_count(rule()), lambda o: o == 0, rule)


def bronze_suite() -> list[Check]:
    """The four rules applied to bronze (and, before deduplication, to raw)."""
    return [
        check_min_rows(100, "row_count_min_100"),
        check_not_null("pid", "no_null_pid"),
        check_positive("selling_price_num", "actual_price_num", name="positive_prices"),
        check_between("average_rating_num", 0.0, 5.0, "rating_range_0_5"),
    ]


def run_checks(df: DataFrame, checks: Sequence[Check], group_by: Sequence[str] = ()) -> DataFrame:
    """Evaluate every check in one aggregation; one row per (group, check).

    Columns: the group keys, ``check``, ``observed`` (bigint), ``passed``.
    Without groups an empty input still yields one row per check.
    """
    aggs = [c.observed().cast("bigint").alias(f"__o{i}") for i, c in enumerate(checks)]
    keys = [F.col(k) for k in group_by]
    agg = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("check_pos"),
                F.lit(c.name).alias("check"),
                F.col(f"__o{i}").alias("observed"),
                c.passes(F.col(f"__o{i}")).alias("passed"),
            )
            for i, c in enumerate(checks)
        ]
    )
    out = agg.select(*keys, F.inline(rows))
    return out.select(*[F.col(k) for k in group_by], "check", "observed", "passed", "check_pos")


def verdict(results: DataFrame) -> DataFrame:
    """One row: ``passed`` true only if every check passed."""
    return results.agg(F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"))


def violating_rows(df: DataFrame, checks: Sequence[Check], columns: Sequence[str]) -> DataFrame:
    """One row per (input row, broken row-level rule), with the rule's name in ``check``."""
    rules = [c for c in checks if c.row_rule is not None]
    tagged = F.filter(
        F.array(*[F.when(c.row_rule(), F.lit(c.name)) for c in rules]),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(*[F.col(c) for c in columns], F.explode(tagged).alias("check"))
    )


def passing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Rows that break no row-level rule (the clean set)."""
    cond = F.lit(True)
    for c in checks:
        if c.row_rule is not None:
            cond = cond & ~c.row_rule()
    return df.where(cond)


def _html_escape(c: Column) -> Column:
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


# A page for mail and browsers: title, verdict colour, verdict, check rows.
_REPORT_PAGE = """<!DOCTYPE html>
<html lang="en">
<head><meta charset="utf-8"><title>%1$s</title></head>
<body style="font-family: sans-serif">
<h1>%1$s</h1>
<p>Verdict: <strong style="color: %2$s">%3$s</strong></p>
<table style="text-align: left">
<thead><tr><th>Check</th><th>Result</th></tr></thead>
<tbody>
%4$s
</tbody>
</table>
</body>
</html>"""


def render_report(results: DataFrame, title: str = "Bronze DQ Report") -> DataFrame:
    """One-row HTML report: heading, PASS (green) or FAIL (red), one table row per check.

    Check rows keep the suite's order.  Rendering is an aggregation over the
    (small, fixed-size) check rows, so it runs on executors like any query.
    """
    line = F.format_string(
        "<tr><td>%s</td><td>%s</td></tr>",
        _html_escape(F.col("check")),
        F.when(F.col("passed"), "True").otherwise("False"),
    )
    ordered = F.array_sort(F.collect_list(F.struct(F.col("check_pos"), line.alias("line"))))
    ok = F.coalesce(F.bool_and("passed"), F.lit(True))
    html = F.format_string(
        _REPORT_PAGE,
        _html_escape(F.lit(title)),
        F.when(ok, "green").otherwise("red"),
        F.when(ok, "PASS").otherwise("FAIL"),
        F.array_join(ordered["line"], "\n"),
    )
    return results.agg(html.alias("html"))


def write_report(report: DataFrame, path: str) -> None:
    """Write the report as a single text file, replacing the previous report."""
    report.coalesce(1).write.mode("overwrite").text(path)


def pass_metric(
    results: DataFrame,
    now: dt.datetime,
    metric: str = "BronzeDQPass",
) -> DataFrame:
    """One row ``(metric, value, ts)``: 1.0 when every check passed, else 0.0."""
    ok = F.coalesce(F.bool_and("passed"), F.lit(True))
    return results.agg(
        F.lit(metric).alias("metric"),
        F.when(ok, F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"),
        F.lit(now).cast("timestamp").alias("ts"),
    )


class QualityGateError(RuntimeError):
    """Raised after publishing when a quality suite fails; carries the check rows."""

    def __init__(self, message: str, results: DataFrame | None = None):
        super().__init__(message)
        self.results = results


def publish_and_enforce(
    spark: SparkSession,
    results: DataFrame,
    report_path: str,
    metric_path: str,
    now: dt.datetime,
) -> DataFrame:
    """Publish the report and the pass metric, then raise if any check failed.

    ``results`` is materialised once (it is one row per check) so that the
    report, the metric and the verdict all describe the same evaluation.
    Returns the check rows when the suite passes.
    """
    rows = results.collect()  # one row per check: a fixed, tiny result
    frozen = spark.createDataFrame(rows, results.schema)
    write_report(render_report(frozen), report_path)
    write_append(pass_metric(frozen, now), metric_path)
    failed = [r["check"] for r in rows if not r["passed"]]
    if failed:
        raise QualityGateError(f"quality checks failed: {failed}", frozen)
    return frozen


def write_append(df: DataFrame, path: str) -> None:
    """Append rows to a history dataset."""
    df.write.mode("append").parquet(path)


def quality_gate(
    spark: SparkSession,
    df: DataFrame,
    checks: Sequence[Check],
    report_path: str,
    metric_path: str,
    now: dt.datetime,
) -> DataFrame:
    """Run ``checks`` on ``df``, publish report and metric, raise on FAIL, else return ``df``."""
    publish_and_enforce(spark, run_checks(df, checks), report_path, metric_path, now)
    return df
