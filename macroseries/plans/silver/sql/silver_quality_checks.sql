WITH held AS (
    SELECT series_id, series_kind, obs_date, value, date_trunc('month', obs_date) AS month_start,
        count(obs_date) OVER (PARTITION BY series_id, month_start) > 1 AS repeated
    FROM series_registry LEFT JOIN ${long_silver} USING (market_id, series_kind)
), checks (series_id, check_name, failures, first_failure) AS (
    SELECT series_id, 'present', (count(value) = 0)::BIGINT, NULL::DATE FROM held GROUP BY 1
    UNION ALL
    SELECT series_id, 'positive', count(*) FILTER (value <= 0), min(obs_date) FILTER (value <= 0)
    FROM held WHERE series_kind IN ('fx', 'activity') GROUP BY 1
    UNION ALL
    SELECT series_id, 'non_negative', count(*) FILTER (value < 0), min(obs_date) FILTER (value < 0)
    FROM held WHERE series_kind = 'rate' GROUP BY 1
    UNION ALL
    SELECT series_id, 'unique_month', count(DISTINCT month_start) FILTER (repeated),
        min(obs_date) FILTER (repeated)
    FROM held WHERE series_kind IN ('inflation', 'activity') GROUP BY 1
)
SELECT series_id, check_name, failures, failures = 0 AS passed, first_failure FROM checks
