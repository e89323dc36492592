WITH spaced AS (
    SELECT *, count(*) OVER (PARTITION BY series_id, obs_date) AS on_date,
        obs_date - lag(obs_date) OVER (PARTITION BY series_id ORDER BY obs_date) AS gap
    FROM ${audited_records}
), findings AS (
    SELECT series_id, count(*) AS records,
        count(DISTINCT obs_date) FILTER (on_date > 1) AS repeated_dates,
        count(*) FILTER (obs_date IS NULL) AS null_dates,
        count(*) FILTER (value IS NULL) AS null_values,
        count(*) FILTER (value IS NULL OR value <= 0) AS not_positive,
        count(*) FILTER (gap > 3) AS long_gaps
    FROM spaced
    GROUP BY series_id
)
SELECT series_id,
    CASE WHEN series_id NOT IN (SELECT series_id FROM bronze_snapshots) THEN 'missing'
        WHEN records IS NULL THEN 'unreadable'
        WHEN repeated_dates + null_dates + not_positive = 0 THEN 'passed'
        ELSE 'failed' END AS status,
    findings.* EXCLUDE (series_id)
FROM series_registry LEFT JOIN findings USING (series_id)
WHERE series_kind = 'fx'
