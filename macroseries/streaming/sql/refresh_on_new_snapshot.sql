WITH chosen AS (
    SELECT series_id, arg_min(snapshot_date, age) AS snapshot_date
    FROM ${snapshot_states}
    WHERE usable
    GROUP BY series_id
)
SELECT * FROM ${replaced_silver}
