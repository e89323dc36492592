SELECT series_id, month_start, value AS activity,
    round_even(round((value / lag(value) OVER w - 1) * 1e4, 6), 0) / 100 AS growth_mom_pct
FROM ${audited_months}
WHERE series_kind = 'activity' AND least_value > 0
WINDOW w AS (PARTITION BY series_id ORDER BY month_start)
