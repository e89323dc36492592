WITH months AS ${published_inflation},
scores AS (
    SELECT *, 'level' AS ranking, inflation AS score FROM months
    UNION ALL
    SELECT m.*, 'acceleration', round(round((m.inflation - p.inflation) * 100, 6)) / 100
    FROM months m JOIN months p ON p.market_id = m.market_id AND p.month_no = m.month_no - 1
)
SELECT market_id, ranking,
    row_number() OVER (PARTITION BY market_id, ranking ORDER BY score DESC, month_no) AS position,
    month_start, inflation, score
FROM scores
QUALIFY position <= 5
