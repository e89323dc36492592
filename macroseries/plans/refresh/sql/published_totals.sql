-- Each market's figures in staging and both facts, as built from the including query's `long_form`.
WITH silver_fx AS (SELECT *, value AS fx_quote FROM long_form WHERE series_kind = 'fx'),
published (table_name, market_id, day, measure) AS (
    SELECT 'stg_' || series_kind, market_id, obs_date, value FROM long_form
    UNION ALL SELECT 'daily_fx_fact', market_id, obs_date, ma_30 FROM ${daily_fx_fact}
    UNION ALL
    SELECT 'monthly_macro_fact', market_id, month_start, inflation_12m
    FROM ${monthly_fact_of_long_form}
)
SELECT table_name, market_id, count(*) AS row_count, min(day) AS first_date, max(day) AS last_date,
    round(sum(measure), 6) AS total
FROM published
GROUP BY ALL
