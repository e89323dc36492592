-- The runs are load, clean, build, test and extract. Each row exists from one run to another.
WITH stored (table_name, day, first_run, last_run) AS (
    SELECT 'bronze', snapshot_date, 1, 4 FROM bronze_snapshots
    UNION ALL SELECT 'bronze', snapshot_date, 5, 5 FROM ${landed_snapshots}
    UNION ALL SELECT 'silver_' || series_kind, obs_date, 1, 1 FROM ${long_silver}
    UNION ALL SELECT 'silver_' || series_kind, obs_date, 2, 5 FROM ${bronze_to_silver}
    UNION ALL SELECT 'stg_' || series_kind, obs_date, 1, 5 FROM ${long_silver}
    UNION ALL SELECT 'daily_fx_fact', obs_date, 3, 5 FROM ${daily_fx_fact}
    UNION ALL SELECT 'monthly_macro_fact', month_start, 3, 5 FROM ${monthly_macro_fact}
),
runs (run_number, stage) AS (
    VALUES (1::BIGINT, 'load'), (2, 'clean'), (3, 'build'), (4, 'test'), (5, 'extract')
),
names (table_name) AS (
    SELECT unnest(['bronze', 'daily_fx_fact', 'monthly_macro_fact'])
    UNION ALL
    SELECT layer || kind
    FROM unnest(['silver_', 'stg_']) l(layer),
        unnest(['fx', 'rate', 'inflation', 'activity']) k(kind)
),
tested AS (
    SELECT table_name, sum(failures)::BIGINT AS failures FROM ${gold_quality_report} GROUP BY ALL
)
SELECT run_number, stage, n.table_name, count(day) AS row_count, min(day) AS first_date,
    max(day) AS last_date, max(if(run_number >= 4, failures, NULL)) AS failures
FROM runs CROSS JOIN names n
LEFT JOIN tested USING (table_name)
LEFT JOIN stored s ON s.table_name = n.table_name AND run_number BETWEEN first_run AND last_run
GROUP BY ALL
