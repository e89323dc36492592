SELECT 'stg_' || series_kind AS table_name, market_id,
    CASE series_kind WHEN 'fx' THEN 'fx_quote' WHEN 'rate' THEN 'daily_rate'
        WHEN 'inflation' THEN 'inflation_pct' ELSE 'activity_index' END AS value_column,
    count(*) AS row_count, min(obs_date) AS first_date, max(obs_date) AS last_date,
    min(value) AS min_value, max(value) AS max_value
FROM ${long_silver}
GROUP BY series_kind, market_id
