WITH daily AS (
    SELECT * FROM ${long_silver} WHERE series_kind IN ('fx', 'rate')
), days AS (
    SELECT market_id, series_kind,
        unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS missing_date
    FROM daily
    GROUP BY market_id, series_kind
)
SELECT d.*, o.obs_date AS previous_date
FROM days d
ASOF JOIN daily o
    ON o.market_id = d.market_id AND o.series_kind = d.series_kind AND missing_date >= o.obs_date
WHERE o.obs_date < missing_date AND isodow(missing_date) <= 5 AND NOT EXISTS (
    SELECT 1 FROM markets m JOIN holidays USING (calendar_code)
    WHERE m.market_id = d.market_id AND holiday_date = missing_date
)
