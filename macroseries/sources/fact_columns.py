"""Column types and catalog descriptions for the daily and monthly fact tables."""

DAILY_FACT_DESCRIPTION = (
    "One row per market and trading day: the closing quote with its changes, moving averages,"
    " volatility and regime. Frames count quotes, not days, and may be partial."
)
DAILY_FACT_COLUMNS = {
    "market_id": ("bigint", "The market."),
    "obs_date": ("date", "The trading day, unique within a market."),
    "year": ("bigint", "The year of that day. Filter on it to read fewer files."),
    "month": ("bigint", "The month of that day, from 1 to 12."),
    "value": ("double", "The closing quote, in local money per foreign unit."),
    "change_abs": ("double", "The quote less the one before it."),
    "change_pct": ("double", "The change from the quote before, in percent."),
    "ma_7": ("double", "The mean of the last 7 quotes."),
    "ma_30": ("double", "The mean of the last 30 quotes."),
    "volatility_30": ("double", "The sample standard deviation of the last 30 quotes."),
    "min_30": ("double", "The lowest of the last 30 quotes."),
    "max_30": ("double", "The highest of the last 30 quotes."),
    "regime": (
        "string",
        "shock_up or shock_down from 2%, elevated from 1%, otherwise normal.",
    ),
    "stress_flag": ("bigint", "1 on the day of a shock, otherwise 0."),
}

MONTHLY_FACT_DESCRIPTION = (
    "One row per market and month: quote, policy rate, inflation and activity side by side, with"
    " real rates and growth. A figure that is not yet published is null."
)
MONTHLY_FACT_COLUMNS = {
    "market_id": ("bigint", "The market."),
    "month_start": ("date", "The first day of the month."),
    "seq": ("bigint", "1, unless a monthly series has several figures for the month."),
    "year": ("bigint", "The year of the month. Filter on it to read fewer files."),
    "month": ("bigint", "The month, from 1 to 12."),
    "fx_avg": ("double", "The mean closing quote."),
    "fx_days": ("bigint", "The number of quotes."),
    "rate_avg": ("double", "The mean policy rate, in percent a day."),
    "rate_sum": ("double", "The sum of the daily policy rates, in percent."),
    "inflation": ("double", "The change of prices in the month, in percent."),
    "activity": ("double", "The index of economic activity."),
    "inflation_12m": ("double", "The sum of inflation over the last 12 rows."),
    "real_rate": ("double", "rate_sum less inflation."),
    "real_rate_annual_est": (
        "double",
        "rate_avg less inflation_12m; mind that the units differ.",
    ),
    "activity_mom_pct": ("double", "The growth of activity over one row, in percent."),
    "activity_yoy_pct": ("double", "The growth of activity over 12 rows, in percent."),
    "fx_mom_pct": ("double", "The change of fx_avg over one row, in percent."),
}
