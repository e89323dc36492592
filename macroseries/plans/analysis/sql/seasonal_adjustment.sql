WITH months AS (
    SELECT market_id, date_trunc('month', obs_date)::DATE AS month_start,
        arg_min(activity_index, obs_date) AS activity
    FROM silver_activity
    WHERE activity_index > 0
    GROUP BY ALL
), nearby AS (
    SELECT m.*, o.activity AS other, abs(date_diff('month', m.month_start, o.month_start)) AS apart
    FROM months m JOIN months o USING (market_id)
    WHERE apart <= 6
), trends AS (
    SELECT market_id, month_start, activity,
        CASE WHEN count(*) = 13 THEN sum(other / if(apart = 6, 24, 12)) END AS trend
    FROM nearby
    GROUP BY ALL
), seasons AS (
    SELECT market_id, month(month_start) AS season, avg(activity / trend) AS raw
    FROM trends
    GROUP BY ALL
), factors AS (
    SELECT market_id, season,
        CASE WHEN count(raw) OVER market = 12 THEN raw / avg(raw) OVER market END AS seasonal_factor
    FROM seasons
    WINDOW market AS (PARTITION BY market_id)
)
SELECT t.*, seasonal_factor, activity / seasonal_factor AS adjusted
FROM trends t JOIN factors f ON f.market_id = t.market_id AND season = month(month_start)
