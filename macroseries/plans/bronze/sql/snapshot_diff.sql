WITH contents AS ${snapshot_values},
pairs AS (
    SELECT series_id, snapshot_date,
        lag(snapshot_date) OVER (PARTITION BY series_id ORDER BY snapshot_date) AS previous_snapshot
    FROM (SELECT DISTINCT series_id, snapshot_date FROM contents)
    QUALIFY previous_snapshot IS NOT NULL
), earlier AS (
    SELECT p.*, obs_date, value AS old_value
    FROM pairs p
    JOIN contents c ON c.series_id = p.series_id AND c.snapshot_date = p.previous_snapshot
), later AS (
    SELECT p.*, obs_date, value AS new_value
    FROM pairs p JOIN contents USING (series_id, snapshot_date)
)
SELECT series_id, snapshot_date, obs_date, previous_snapshot,
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
        ELSE 'revised' END AS change_kind,
    old_value, new_value
FROM earlier FULL JOIN later USING (series_id, snapshot_date, previous_snapshot, obs_date)
WHERE old_value IS DISTINCT FROM new_value
