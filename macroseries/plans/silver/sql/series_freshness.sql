WITH due AS (
    SELECT series_id, max(obs_date) FILTER (obs_date <= DATE '2025-01-13') AS last_date,
        CASE WHEN series_kind IN ('fx', 'rate') THEN last_date + 5
            ELSE (date_trunc('month', last_date) + INTERVAL 2 MONTH)::DATE + 59 END AS due_date
    FROM series_registry LEFT JOIN ${long_silver} USING (market_id, series_kind)
    GROUP BY series_id, series_kind
)
SELECT series_id,
    CASE WHEN last_date IS NULL THEN 'absent' WHEN due_date < DATE '2025-01-13' THEN 'overdue'
        ELSE 'fresh' END AS status,
    last_date, due_date,
    CASE WHEN status = 'overdue' THEN DATE '2025-01-13' - due_date END AS days_overdue
FROM due
