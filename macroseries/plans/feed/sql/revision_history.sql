WITH marked AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER polls AS starts
    FROM ${polled_values}
    WINDOW polls AS (PARTITION BY series_id, obs_date ORDER BY fetched_at)
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at) AS run
    FROM marked
)
SELECT series_id, obs_date, run::BIGINT AS version, min(value) AS value,
    min(fetched_at) AS known_from,
    lead(min(fetched_at)) OVER (PARTITION BY series_id, obs_date ORDER BY run) AS known_to,
    count(*) AS deliveries
FROM numbered
GROUP BY series_id, obs_date, run
