-- Each date's first valid record in each snapshot.
SELECT series_id, snapshot_date, age, obs_date, arg_min(value, ordinal) AS value
FROM ${snapshot_records}
WHERE obs_date IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
