WITH stress AS (
    SELECT *, row_no - lag(row_no) OVER (PARTITION BY market_id ORDER BY obs_date) AS rows_apart
    FROM ${quote_changes}
    WHERE abs(change_pct) >= 2
), numbered AS (
    SELECT *,
        count(*) FILTER (rows_apart > 5) OVER (PARTITION BY market_id ORDER BY obs_date) AS episode
    FROM stress
)
SELECT market_id, min(obs_date) AS start_date, max(obs_date) AS end_date,
    max(row_no) - min(row_no) + 1 AS trading_days,
    count(*) FILTER (change_pct > 0) AS shocks_up, count(*) FILTER (change_pct < 0) AS shocks_down,
    first(obs_date ORDER BY abs(change_pct) DESC, obs_date) AS peak_date,
    first(change_pct ORDER BY abs(change_pct) DESC, obs_date) AS peak_change_pct
FROM numbered
GROUP BY market_id, episode
