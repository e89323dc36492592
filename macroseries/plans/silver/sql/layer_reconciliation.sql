WITH newest AS (
    SELECT series_id, obs_date, value AS bronze FROM ${snapshot_values} WHERE age = 1
), held AS (
    SELECT series_id, obs_date, value AS silver
    FROM ${long_silver} JOIN series_registry USING (market_id, series_kind)
), dates AS (
    SELECT * FROM newest FULL JOIN held USING (series_id, obs_date)
)
SELECT series_id,
    count(bronze) FILTER (silver IS NULL) AS only_bronze,
    count(silver) FILTER (bronze IS NULL) AS only_silver,
    count(*) FILTER (bronze <> silver) AS differing,
    count(*) FILTER (bronze = silver) AS matching,
    only_bronze + only_silver + differing = 0 AS in_sync
FROM series_registry LEFT JOIN dates USING (series_id)
GROUP BY series_id
