WITH RECURSIVE days AS (
    SELECT market_id, obs_date, regime,
        lead(regime) OVER (PARTITION BY market_id ORDER BY obs_date) AS next_regime
    FROM ${quote_changes}
), steps AS (
    SELECT market_id, regime, next_regime,
        count(*) / sum(count(*)) OVER (PARTITION BY market_id, regime) AS chance
    FROM days
    WHERE next_regime IS NOT NULL
    GROUP BY market_id, regime, next_regime
), walk (market_id, horizon, regime, probability) AS (
    SELECT market_id, 0::BIGINT, regime, 1::DOUBLE FROM days WHERE next_regime IS NULL
    UNION ALL
    SELECT market_id, horizon + 1, coalesce(next_regime, regime),
        sum(probability * coalesce(chance, 1))
    FROM walk LEFT JOIN steps USING (market_id, regime)
    WHERE horizon < 20
    GROUP BY ALL
), asked AS (
    SELECT *, unnest(['shock_up', 'shock_down', 'elevated', 'normal']) AS regime
    FROM (SELECT DISTINCT market_id, horizon FROM walk WHERE horizon IN (1, 5, 20))
)
SELECT market_id, horizon, regime, coalesce(probability, 0) AS probability
FROM asked LEFT JOIN walk USING (market_id, horizon, regime)
