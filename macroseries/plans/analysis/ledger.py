"""Restatement of ledger payments: currency conversion, interest accrual and inflation indexation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import growth_factor
from macroseries.functions.dates import calendar_date, month_start
from macroseries.kinds import FX, INFLATION, MARKET_KEYS, RATE
from macroseries.operators.evaluation import repartition_by_keys
from macroseries.operators.long_series import with_position
from macroseries.operators.resample import when_kind
from macroseries.operators.skew import lookup_join
from macroseries.operators.windows import earlier, date_ordered_window, expanding_window
from macroseries.sources.inputs import read_silver, read_table
from macroseries.sources.workspace import checkpoint

# Orders serve as synthetic payments, with their dates wrapped into this three-year range.
_FIRST_PAYMENT_DAY = date(2022, 1, 1)
_PAYMENT_DAYS = 1096


def with_restated_amounts(payments: DataFrame, silver: DataFrame) -> DataFrame:
    """Add converted, accrued and indexed amounts to payments (`market_id`, `paid_on`, `amount`).

    `foreign_amount` uses the latest positive quote as of the payment date, dated `quote_date`.
    `accrued_amount` compounds policy rates from the payment date onward, and `indexed_amount`
    compounds inflation from the payment month onward. Each is null if its series had not started
    by the payment date.

    Factors are computed once per market and date, so the ledger itself only needs a lookup join.
    """
    join_keys = [*MARKET_KEYS, "paid_on"]
    factors = checkpoint(_restatement_factors(payments.select(*join_keys), silver))
    amount = F.col("amount")
    return lookup_join(payments, factors, join_keys, "left").select(
        *payments.columns,
        F.col("quote.obs_date").alias("quote_date"),
        (amount / F.col("quote.fx")).alias("foreign_amount"),
        (amount * F.col("accrual")).alias("accrued_amount"),
        (amount * F.col("indexation")).alias("indexed_amount"),
    )


def _restatement_factors(days: DataFrame, silver: DataFrame) -> DataFrame:
    payment_dates = days.distinct().withColumnRenamed("paid_on", "obs_date")
    combined = silver.unionByName(payment_dates, allowMissingColumns=True)
    timeline = (
        repartition_by_keys(combined, MARKET_KEYS, silver.count() + days.count())
        .groupBy(*MARKET_KEYS, "obs_date")
        .agg(
            *(
                F.max(when_kind(kind, "value")).alias(kind.name)
                for kind in (FX, RATE, INFLATION)
            ),
            F.max(F.col("series_kind").isNull()).alias("asked"),
        )
        .withColumn("month", month_start("obs_date"))
    )
    window = date_ordered_window(MARKET_KEYS)
    last_inflation_month = F.max(F.when(F.col("inflation").isNotNull(), F.col("month")))
    is_duplicate_month = last_inflation_month.over(earlier(window)).eqNullSafe(
        F.col("month")
    )
    timeline = timeline.withColumn(
        "inflation", F.when(~is_duplicate_month, F.col("inflation"))
    )

    def compound_rates(pct_col: str, order_col: str) -> Column:
        reverse_window = Window.partitionBy(*MARKET_KEYS).orderBy(F.desc(order_col))
        product = F.coalesce(
            F.product(growth_factor(pct_col)).over(reverse_window), F.lit(1.0)
        )
        return F.when(F.count(pct_col).over(expanding_window(window)) > 0, product)

    latest_quote = F.max(F.when(F.col("fx") > 0, F.struct("obs_date", "fx"))).over(
        expanding_window(window)
    )
    factors = {
        "quote": latest_quote,
        "accrual": compound_rates("rate", "obs_date"),
        "indexation": compound_rates("inflation", "month"),
    }
    payment_factors = timeline.withColumns(factors).filter("asked")
    return payment_factors.select(
        *MARKET_KEYS, F.col("obs_date").alias("paid_on"), *factors
    )


def orders_as_payments(orders: DataFrame, markets: DataFrame) -> DataFrame:
    """Convert orders without nulls to payments, assigning customers to markets round-robin by id."""
    indexed_markets = with_position(
        markets.select(*MARKET_KEYS, F.lit(0).alias("all")), ["all"], MARKET_KEYS
    )
    day_offset = F.pmod(F.unix_date(calendar_date("o_orderdate")), _PAYMENT_DAYS)
    payments = orders.dropna().select(
        "o_orderkey",
        F.pmod("o_custkey", F.lit(markets.count() or 1)).alias("position"),
        F.date_add(F.lit(_FIRST_PAYMENT_DAY), day_offset).alias("paid_on"),
        F.col("o_totalprice").alias("amount"),
    )
    finite_payments = payments.filter(F.abs("amount") < float("inf"))
    joined = lookup_join(
        finite_payments, indexed_markets.select(*MARKET_KEYS, "position"), ["position"]
    )
    return joined.select("o_orderkey", *MARKET_KEYS, "paid_on", "amount")


def restate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment at its as-of FX quote, and compound it by policy rates and by inflation."""
    orders, markets = (
        read_table(spark, data_dir, name) for name in ("orders", "markets")
    )
    silver = read_silver(spark, data_dir, FX, RATE, INFLATION)
    return with_restated_amounts(orders_as_payments(orders, markets), silver)
