WITH daily AS ${daily_fx_fact},
monthly AS ${monthly_macro_fact},
results (table_name, check_name, column_name, failures) AS (
    SELECT 'daily_fx_fact', 'unique', 'obs_date', count(*)
    FROM (SELECT 1 FROM daily GROUP BY market_id, obs_date HAVING count(obs_date) > 1)
    UNION ALL
    SELECT 'daily_fx_fact', 'not_null', 'obs_date', count(*) FROM daily WHERE obs_date IS NULL
    UNION ALL
    SELECT 'daily_fx_fact', 'not_null', 'value', count(*)
    FROM daily WHERE value IS NULL OR isnan(value)
    UNION ALL
    SELECT 'monthly_macro_fact', 'unique', 'month_start', count(*)
    FROM (SELECT 1 FROM monthly GROUP BY market_id, month_start HAVING count(month_start) > 1)
    UNION ALL
    SELECT 'monthly_macro_fact', 'not_null', 'month_start', count(*)
    FROM monthly WHERE month_start IS NULL
)
SELECT *, failures = 0 AS passed FROM results
