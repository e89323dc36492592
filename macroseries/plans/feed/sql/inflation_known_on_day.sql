WITH figures AS (
    SELECT * FROM ${valid_feed} JOIN series_registry USING (series_id)
    WHERE series_kind = 'inflation'
)
SELECT q.market_id, q.obs_date, q.fx_quote, f.obs_date AS inflation_date, f.value AS inflation,
    f.fetched_at AS known_at
FROM silver_fx q
LEFT JOIN figures f ON f.market_id = q.market_id AND f.fetched_at::DATE <= q.obs_date
QUALIFY row_number() OVER (
    PARTITION BY q.market_id, q.obs_date ORDER BY f.obs_date DESC, f.fetched_at DESC, f.record_id
) = 1
