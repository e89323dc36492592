WITH islands AS (
    SELECT *, max(obs_date) OVER (PARTITION BY market_id) AS last_date,
        row_no - row_number() OVER (PARTITION BY market_id, value ORDER BY obs_date) AS island
    FROM ${quote_changes}
)
SELECT market_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS quotes, value,
    end_date = last_date AS ongoing
FROM islands
GROUP BY market_id, value, island, last_date
HAVING count(*) >= 5
