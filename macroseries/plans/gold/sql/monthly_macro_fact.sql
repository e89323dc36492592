WITH aligned AS (
    SELECT m.market_id, month_start,
        row_number() OVER (
            PARTITION BY m.market_id, month_start ORDER BY i.obs_date, a.obs_date
        ) AS seq,
        year(month_start) AS year, month(month_start) AS month, fx_avg, fx_days, rate_avg,
        round(round(rate_total * 1e4, 6)) / 1e4 AS rate_sum,
        round(round(inflation_pct * 100, 6)) / 100 AS inflation,
        round(round(activity_index * 100, 6)) / 100 AS activity
    FROM ${market_months} m
    LEFT JOIN silver_inflation i
        ON i.market_id = m.market_id AND date_trunc('month', i.obs_date) = month_start
    LEFT JOIN silver_activity a
        ON a.market_id = m.market_id AND date_trunc('month', a.obs_date) = month_start
)
SELECT *,
    round(round(sum(inflation) OVER (w ROWS 11 PRECEDING) * 100, 6)) / 100 AS inflation_12m,
    round(round((rate_sum - inflation) * 100, 6)) / 100 AS real_rate,
    round(round((rate_avg - inflation_12m) * 100, 6)) / 100 AS real_rate_annual_est,
    round(round((activity / nullif(lag(activity) OVER w, 0) - 1) * 1e4, 6)) / 100
        AS activity_mom_pct,
    round(round((activity / nullif(lag(activity, 12) OVER w, 0) - 1) * 1e4, 6)) / 100
        AS activity_yoy_pct,
    round(round((fx_avg / nullif(lag(fx_avg) OVER w, 0) - 1) * 1e4, 6)) / 100 AS fx_mom_pct
FROM aligned
WINDOW w AS (PARTITION BY market_id ORDER BY month_start, seq)
