WITH gaps AS (
    SELECT market_id, series_kind,
        obs_date - lag(obs_date) OVER (PARTITION BY market_id, series_kind ORDER BY obs_date) AS gap
    FROM ${long_silver}
), tallies AS (
    SELECT *, count(*) AS times FROM gaps GROUP BY ALL
)
SELECT market_id, series_kind, sum(times)::BIGINT AS observations, min(gap) AS min_gap,
    max(gap) AS max_gap, first(gap ORDER BY times DESC, gap NULLS LAST) AS usual_gap
FROM tallies
GROUP BY ALL
