"""Silver data quality checks: validation rules, bronze reconciliation, outliers and missing days."""

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import round_half_away
from macroseries.functions.dates import is_weekday, month_start
from macroseries.functions.statistics import median_of_sorted
from macroseries.kinds import (
    ACTIVITY,
    FX,
    KINDS,
    MARKET_KEYS,
    MONTHLY_KIND_NAMES,
    RATE,
    SERIES_KEYS,
)
from macroseries.operators.evaluation import evaluate_once
from macroseries.operators.quality import Check, violates
from macroseries.operators.windows import date_ordered_window, with_previous
from macroseries.plans.bronze.snapshots import decode_latest_snapshots, explode_records
from macroseries.sources.inputs import read_silver, read_table


def check_rules(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the failure count and first failure date per registered series and applicable rule.

    Every series must pass the 'present' check and its kind's sign rule, if there is one. Monthly
    series must also pass the 'unique_month' check.
    """
    is_monthly = F.col("series_kind").isin(MONTHLY_KIND_NAMES)
    rules = [
        (F.col("series_kind") == k.name, k.sign_rule) for k in KINDS if k.sign_rule
    ]
    sign_rule = F.coalesce(*[F.when(applies, rule) for applies, rule in rules])
    violates_sign_rule = reduce(
        or_,
        [applies & violates(silver, Check(rule, "value")) for applies, rule in rules],
    )
    period_stats = silver.groupBy(
        *SERIES_KEYS, F.when(is_monthly, month_start("obs_date"))
    ).agg(
        (F.count("*") > 1).alias("repeated"),
        F.min("obs_date").alias("first_date"),
        F.count_if(violates_sign_rule).alias("wrong_signs"),
        F.min(F.when(violates_sign_rule, F.col("obs_date"))).alias("first_wrong_sign"),
    )
    series_stats = period_stats.groupBy(*SERIES_KEYS).agg(
        F.sum("wrong_signs").alias("wrong_signs"),
        F.min("first_wrong_sign").alias("first_wrong_sign"),
        F.count_if("repeated").alias("repeats"),
        F.min(F.when(F.col("repeated"), F.col("first_date"))).alias("first_repeat"),
    )
    results = F.array(
        _check_result_struct(
            F.lit("present"), F.col("repeats").isNull(), F.lit(None).cast("date")
        ),
        _check_result_struct(
            sign_rule, F.col("wrong_signs"), F.col("first_wrong_sign")
        ),
        _check_result_struct(
            F.when(is_monthly, "unique_month"), F.col("repeats"), F.col("first_repeat")
        ),
    )
    passed = (F.col("failures") == 0).alias("passed")
    return (
        registry.join(series_stats, SERIES_KEYS, "left")
        .select("series_id", F.inline(results))
        .filter(F.col("check_name").isNotNull())
        .select("series_id", "check_name", "failures", passed, "first_failure")
    )


def _check_result_struct(
    check_name: Column, failures: Column, first_failure: Column
) -> Column:
    return F.struct(
        check_name.alias("check_name"),
        F.coalesce(failures.cast("long"), F.lit(0)).alias("failures"),
        first_failure.alias("first_failure"),
    )


def reconcile(
    silver: DataFrame, snapshots: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count matches and mismatches between silver and each registered series' latest snapshot."""
    bronze = explode_records(
        decode_latest_snapshots(registry, snapshots), "observations", *SERIES_KEYS
    )
    combined = bronze.select(
        *SERIES_KEYS, "obs_date", F.col("value").alias("bronze")
    ).unionByName(
        silver.select(*SERIES_KEYS, "obs_date", F.col("value").alias("silver")),
        allowMissingColumns=True,
    )
    # Repartition by series so the per-date and per-series aggregations share one shuffle.
    values_by_date = (
        combined.repartition(*SERIES_KEYS)
        .groupBy(*SERIES_KEYS, "obs_date")
        .agg(F.max("bronze").alias("bronze"), F.max("silver").alias("silver"))
    )
    counts = values_by_date.groupBy(*SERIES_KEYS).agg(
        F.count_if(F.col("silver").isNull()).alias("only_bronze"),
        F.count_if(F.col("bronze").isNull()).alias("only_silver"),
        F.count_if(F.col("bronze") != F.col("silver")).alias("differing"),
        F.count_if(F.col("bronze") == F.col("silver")).alias("matching"),
    )
    mismatch_columns = ["only_bronze", "only_silver", "differing"]
    return (
        registry.join(counts, SERIES_KEYS, "left")
        .select("series_id", *mismatch_columns, "matching")
        .fillna(0)
        .withColumn("in_sync", F.greatest(*mismatch_columns) == 0)
    )


def flag_bad_prints(
    series: DataFrame,
    keys: Sequence[str],
    window_radius: int = 3,
    min_neighbours: int = 4,
    tolerance: float = 0.25,
) -> DataFrame:
    """Add `is_bad`, true where the relative deviation from `local_median` exceeds `tolerance`.

    The median covers the `window_radius` rows on either side. It is robust to outliers, so a
    misplaced decimal point does not cause the adjacent rows to be flagged too.
    """
    window = date_ordered_window(keys)
    offsets = [offset for offset in range(-window_radius, window_radius + 1) if offset]
    neighbour_values = F.array(
        *[F.lag("value", offset).over(window) for offset in offsets]
    )
    non_null_flags = [
        F.col("nearby")[i].isNotNull().cast("int") for i in range(len(offsets))
    ]
    # Sort descending so that nulls from offsets beyond either end of the series come last.
    with_neighbours = evaluate_once(
        series.withColumn("nearby", neighbour_values),
        neighbours=F.sort_array("nearby", asc=False),
        count=reduce(add, non_null_flags),
    )
    median = F.col("local_median")
    deviation = round_half_away(F.abs(F.col("value") - median), 8)
    has_min_neighbours = F.col("count") >= min_neighbours
    median_expr = F.when(
        has_min_neighbours, median_of_sorted(F.col("neighbours"), F.col("count"))
    )
    is_bad = has_min_neighbours & (
        deviation > round_half_away(F.abs(median) * tolerance, 8)
    )
    with_median = with_neighbours.withColumn("local_median", median_expr)
    return with_median.select(*series.columns, median, is_bad.alias("is_bad"))


def find_bad_prints(silver: DataFrame, **thresholds: float) -> DataFrame:
    """Return the long-format rows that `flag_bad_prints` flags with the given `thresholds`."""
    flagged = flag_bad_prints(silver, SERIES_KEYS, **thresholds)
    return flagged.filter("is_bad").select(
        *SERIES_KEYS, "obs_date", "value", "local_median"
    )


def find_missing_days(
    silver: DataFrame, markets: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return the weekdays missing within each daily series, excluding its market's holidays.

    Dates are generated only within gaps, which avoids building a full calendar.
    """
    gaps = with_previous(silver, SERIES_KEYS).filter(F.col("gap_days") > 1)
    gap_dates = F.sequence(F.date_add("previous_date", 1), F.date_sub("obs_date", 1))
    holiday_dates = holidays.select(
        "calendar_code", F.col("holiday_date").alias("missing_date")
    )
    return (
        gaps.select(
            *SERIES_KEYS, F.explode(gap_dates).alias("missing_date"), "previous_date"
        )
        .filter(is_weekday("missing_date"))
        .join(markets.select(*MARKET_KEYS, "calendar_code"), MARKET_KEYS, "left")
        .join(holiday_dates, ["calendar_code", "missing_date"], "left_anti")
        .select(*SERIES_KEYS, "missing_date", "previous_date")
    )


def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every registered series against the rules for its kind."""
    return check_rules(
        read_silver(spark, data_dir), read_table(spark, data_dir, "series_registry")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each registered series in silver against its latest bronze snapshot."""
    return reconcile(
        read_silver(spark, data_dir),
        read_table(spark, data_dir, "bronze_snapshots"),
        read_table(spark, data_dir, "series_registry"),
    )


def bad_print_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the FX quotes and activity index levels that are local outliers."""
    return find_bad_prints(read_silver(spark, data_dir, FX, ACTIVITY))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading days on which a market's FX or rate series has no observation."""
    return find_missing_days(
        read_silver(spark, data_dir, FX, RATE),
        read_table(spark, data_dir, "markets"),
        read_table(spark, data_dir, "holidays"),
    )
