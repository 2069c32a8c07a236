"""Generate revenue reports by applying growth factors from the update feed to each startup's latest report.

Revenue and burn are rounded to cents and customer counts are truncated to integers. A null input or an overflow
yields null. A startup with no previous report starts from the update's opening values.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline_outer,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from venturelake.functions.arrays import scan_array
from venturelake.functions.dates import format_date
from venturelake.functions.numbers import round_even, to_count
from venturelake.operators.cleansing import first_per_key, union_by_name
from venturelake.operators.joins import lookup_join, semi_join, prefilter_by_keys
from venturelake.operators.numbering import with_group_row_number
from venturelake.plans.cleaned import latest_reports, report_history
from venturelake.runtime import run_concurrently, materialize

FIRST_BATCH_STEPS = 5_000
_BATCH_GROWTH_FACTOR = 10
_MAX_BATCH_STEPS = 250_000

_METRIC_COLUMNS = ("monthly_revenue", "burn_rate", "customer_count")
_FACTOR_COLUMNS = ("revenue_factor", "burn_factor", "customer_factor")
_OPENING_COLUMNS = ("opening_revenue", "opening_burn", "opening_customers")
_PASSTHROUGH_METRICS = ("churn_rate", "customer_acquisition_cost", "lifetime_value")


def first_update_per_startup(updates: DataFrame) -> DataFrame:
    """Return the earliest update for each startup."""
    return first_per_key(updates, ["startup_id"], "update_id")


def roll_forward_once(
    updates: DataFrame, startups: DataFrame, reports: DataFrame
) -> DataFrame:
    """Generate the next report for each existing startup in `first_update_per_startup`, with a `has_history` flag."""
    joined = semi_join(updates, startups, "startup_id").join(
        _get_baselines(reports, updates), "startup_id", "left"
    )
    metrics = _apply_growth_factors(
        struct(*_METRIC_COLUMNS, "is_base"), struct(*_FACTOR_COLUMNS, *_OPENING_COLUMNS)
    )
    return joined.select(
        *_passthrough_columns(), *metrics, isnotnull("is_base").alias("has_history")
    )


def roll_forward_all(
    updates: DataFrame,
    startups: DataFrame,
    reports: DataFrame,
    first_batch_size: int = FIRST_BATCH_STEPS,
) -> DataFrame:
    """Generate one report per update of an existing startup, each based on the preceding report.

    Every step rounds, so a startup's sequence cannot be computed as a cumulative product or in parallel chunks.
    The data is partitioned by startup, and each startup's steps are folded in the JVM. Only sequences longer than
    `first_batch_size` are numbered and processed in batches, so that no task holds more than one batch per startup.
    """
    valid_updates = semi_join(updates, startups, "startup_id")
    steps, baselines = valid_updates.select(
        *_passthrough_columns(), *_FACTOR_COLUMNS, *_OPENING_COLUMNS
    ), _get_baselines(reports, updates)
    skewed_keys = (
        valid_updates.groupBy("startup_id")
        .count()
        .filter(col("count") > first_batch_size)
        .select("startup_id")
    )
    if skewed_keys.isEmpty():
        return _apply_steps(steps, baselines)

    steps, baselines, skewed_keys = run_concurrently(
        *(partial(materialize, df) for df in (steps, baselines, skewed_keys))
    )
    results = run_concurrently(
        lambda: _apply_steps(
            lookup_join(steps, skewed_keys, "startup_id", "left_anti"), baselines
        ),
        lambda: union_by_name(
            _iter_step_batches(
                lookup_join(steps, skewed_keys, "startup_id", "left_semi"),
                baselines,
                first_batch_size,
            )
        ),
    )
    return union_by_name(results).drop(*_FACTOR_COLUMNS, *_OPENING_COLUMNS, "_step")


def _passthrough_columns() -> list[Column | str]:
    return [
        "update_id",
        "startup_id",
        format_date(col("day")).alias("reporting_date"),
        *_PASSTHROUGH_METRICS,
    ]


def _get_baselines(reports: DataFrame, updates: DataFrame) -> DataFrame:
    return _to_baselines(
        latest_reports(
            report_history(prefilter_by_keys(reports, updates, "startup_id"))
        )
    )


def _to_baselines(latest: DataFrame) -> DataFrame:
    return latest.select("startup_id", *_METRIC_COLUMNS, lit(True).alias("is_base"))


def _iter_step_batches(
    steps: DataFrame, baselines: DataFrame, batch_size: int
) -> Iterator[DataFrame]:
    """Yield the generated reports batch by batch.

    Nulls propagate, so once every unfinished startup has only null metrics, the remaining steps need no
    sequential processing.
    """
    steps = materialize(
        with_group_row_number(steps, "_step", "startup_id", "update_id")
    )
    step_number, offset = col("_step"), 0
    while not offset or not baselines.dropna("all", subset=_METRIC_COLUMNS).isEmpty():
        batch_reports = _apply_steps(
            steps.filter(step_number.between(offset + 1, offset + batch_size)),
            baselines,
        )
        yield batch_reports
        offset = offset + batch_size
        batch_size = min(batch_size * _BATCH_GROWTH_FACTOR, _MAX_BATCH_STEPS)
        baselines = _to_baselines(batch_reports.filter(step_number == offset))
    yield steps.filter(step_number > offset)


def _apply_steps(steps: DataFrame, baselines: DataFrame) -> DataFrame:
    """Group one batch of steps by startup and apply them in order, starting from each startup's baseline."""

    def compute_next_metrics(previous: Column, step: Column) -> Column:
        return struct(
            *_apply_growth_factors(previous, step), lit(True).alias("is_base")
        )

    step = struct("update_id", *steps.drop("update_id", "startup_id").columns)
    sequences = (
        steps.repartition("startup_id")
        .groupBy("startup_id")
        .agg(sort_array(collect_list(step)).alias("step"))
    )
    metrics = scan_array(
        col("step"), struct(*_METRIC_COLUMNS, "is_base"), compute_next_metrics
    )
    with_metrics = sequences.join(baselines, "startup_id", "left").withColumn(
        "made", F.slice(metrics, 2, size("step"))
    )
    reports = with_metrics.select(
        "startup_id", inline_outer(arrays_zip("step", "made"))
    )
    return materialize(
        reports.select("startup_id", "step.*", "made.*").drop(
            "is_base", *_FACTOR_COLUMNS, *_OPENING_COLUMNS
        )
    )


def _apply_growth_factors(previous: Column, step: Column) -> Iterator[Column]:
    """Multiply the previous metrics by the step's factors, or use its opening values if there is no baseline."""
    for metric, factor, opening in zip(
        _METRIC_COLUMNS, _FACTOR_COLUMNS, _OPENING_COLUMNS
    ):
        product = previous[metric] * step[factor]
        rounded = (
            to_count(product) if metric == "customer_count" else round_even(product, 2)
        )
        yield when(previous["is_base"], rounded).otherwise(step[opening]).alias(metric)
