-- Each month against the calendar month before it.
WITH months AS ${market_months}
SELECT m.market_id, m.month_no, m.first_inflation,
    round(round((m.rate_avg - p.rate_avg) * 1e4, 6)) / 1e4 AS rate_change,
    round(round((m.fx_avg / nullif(p.fx_avg, 0) - 1) * 1e4, 6)) / 100 AS fx_change,
    round(round((m.first_activity / nullif(p.first_activity, 0) - 1) * 1e4, 6)) / 100 AS growth
FROM months m JOIN months p ON p.market_id = m.market_id AND p.month_no = m.month_no - 1
