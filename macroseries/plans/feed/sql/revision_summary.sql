WITH revisions AS (
    SELECT series_id, arg_max(value, fetched_at) - arg_min(value, fetched_at) AS revision
    FROM ${polled_values}
    GROUP BY series_id, obs_date
)
SELECT series_id, count(*) AS observations,
    count(*) FILTER (revision > 0) AS revised_up,
    count(*) FILTER (revision < 0) AS revised_down,
    avg(abs(revision)) AS mean_abs_revision,
    max(abs(revision)) AS max_abs_revision
FROM revisions
GROUP BY series_id
