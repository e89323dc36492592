-- The rows of the audited series in which every record has a number and a month of its own.
SELECT series_id, series_kind, date_trunc('month', obs_date)::DATE AS month_start, value,
    min(value) OVER series AS least_value
FROM ${audited_records}
WINDOW series AS (PARTITION BY series_id)
QUALIFY count(*) OVER series = count(value) OVER series
    AND count(*) OVER series = count(DISTINCT month_start) OVER series
