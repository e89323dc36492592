SELECT series_id, month_start, value AS inflation,
    month_start - lag(month_start) OVER w AS gap_days,
    CASE WHEN row_number() OVER w >= 12
        THEN round_even(round(sum(value) OVER (w ROWS 11 PRECEDING) * 100, 6), 0) / 100
    END AS inflation_12m
FROM ${audited_months}
WHERE series_kind = 'inflation'
WINDOW w AS (PARTITION BY series_id ORDER BY month_start)
