WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, obs_date) AS on_date
    FROM ${audited_records}
), findings AS (
    SELECT series_id, count(*) AS records,
        count(*) FILTER (on_date = 2) AS repeated_dates,
        count(*) FILTER (value IS NULL) AS null_values,
        count(*) FILTER (value < 0) AS negative_values,
        avg(value) AS mean_rate, min(value) AS min_rate, median(value) AS median_rate,
        max(value) AS max_rate
    FROM numbered
    GROUP BY series_id
)
SELECT series_id,
    CASE WHEN series_id NOT IN (SELECT series_id FROM bronze_snapshots) THEN 'missing'
        WHEN records IS NULL THEN 'unreadable'
        WHEN repeated_dates + null_values + negative_values = 0 THEN 'passed'
        ELSE 'failed' END AS status,
    findings.* EXCLUDE (series_id)
FROM series_registry LEFT JOIN findings USING (series_id)
WHERE series_kind = 'rate'
