WITH observed AS ${long_silver},
days AS (
    SELECT market_id, series_kind,
        unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM observed
    GROUP BY market_id, series_kind
)
SELECT d.*, value, o.obs_date AS source_date, o.obs_date < d.obs_date AS filled
FROM days d
ASOF JOIN observed o
    ON o.market_id = d.market_id AND o.series_kind = d.series_kind AND d.obs_date >= o.obs_date
WHERE NOT filled OR d.series_kind IN ('fx', 'rate') OR day(d.obs_date) = 1
