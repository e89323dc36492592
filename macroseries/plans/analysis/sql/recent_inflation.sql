WITH past_year AS (
    SELECT * FROM ${published_inflation}
    QUALIFY month_no > max(month_no) OVER (PARTITION BY market_id) - 12
)
SELECT market_id, max(month_start) AS month_start, arg_max(inflation, month_no) AS inflation,
    round(round(sum(inflation) * 100, 6)) / 100 AS inflation_12m, count(*) AS months
FROM past_year
GROUP BY market_id
