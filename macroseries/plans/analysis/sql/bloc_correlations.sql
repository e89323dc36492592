-- By brute force, the correlation of every two markets of a bloc, in both directions.
WITH moves AS (
    SELECT market_id, bloc_id, obs_date, return_pct
    FROM ${quote_changes} JOIN markets USING (market_id)
    WHERE return_pct IS NOT NULL
)
SELECT a.market_id, b.market_id AS peer_id, count(*) AS common_days,
    round(corr(a.return_pct, b.return_pct), 6) AS correlation
FROM moves a JOIN moves b USING (bloc_id, obs_date)
WHERE a.market_id <> b.market_id
GROUP BY a.market_id, b.market_id
HAVING count(*) >= 60
    AND min(a.return_pct) < max(a.return_pct) AND min(b.return_pct) < max(b.return_pct)
