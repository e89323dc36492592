SELECT series_id, obs_date, arg_min(value, age) AS value,
    arg_min(snapshot_date, age) AS snapshot_date, count(*) AS snapshots,
    count(DISTINCT value) AS versions
FROM ${snapshot_values}
GROUP BY series_id, obs_date
