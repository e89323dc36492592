WITH recent AS (
    SELECT * FROM ${market_months}
    WHERE rate_avg IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY month_no DESC) <= 6
)
SELECT market_id, count(*) AS months, min(month_start) AS first_month,
    max(month_start) AS last_month, arg_min(rate_avg, month_no) AS first_rate,
    arg_max(rate_avg, month_no) AS last_rate,
    round(round((last_rate - first_rate) * 1e4, 6)) / 1e4 AS rate_change,
    CASE WHEN rate_change >= 0.0005 THEN 'tightening' WHEN rate_change <= -0.0005 THEN 'easing'
        ELSE 'stable' END AS trajectory
FROM recent
GROUP BY market_id
