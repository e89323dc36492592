WITH attempts AS (
    SELECT series_id, run_at, response_id, wait_ms,
        row_number() OVER (PARTITION BY series_id, run_at ORDER BY requested_at, response_id) AS n,
        CASE WHEN wait_ms > 15000 THEN 'timeout'
            WHEN http_status IS NULL OR wait_ms IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
            ELSE 'ok' END AS outcome
    FROM (SELECT DISTINCT * FROM api_responses) SEMI JOIN series_registry USING (series_id)
), made AS (
    SELECT * FROM attempts
    QUALIFY n <= least(3, min(n) FILTER (outcome = 'ok') OVER (PARTITION BY series_id, run_at))
)
SELECT series_id, run_at, count(*) AS attempts, arg_max(outcome, n) AS outcome,
    arg_max(response_id, n) AS response_id,
    sum(least(coalesce(wait_ms, 0), 15000))::BIGINT AS waited_ms
FROM made
GROUP BY series_id, run_at
