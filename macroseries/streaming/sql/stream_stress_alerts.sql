WITH moves AS (
    SELECT t.*, quoted_at::DATE AS alert_date, fx_quote AS base_quote,
        round(round((price - fx_quote) / fx_quote * 1e4, 6)) / 100 AS change_pct
    FROM ${distinct_ticks} t
    ASOF JOIN silver_fx q ON q.market_id = t.market_id AND quoted_at::DATE > obs_date
)
SELECT market_id, alert_date,
    CASE WHEN change_pct >= 2 THEN 'shock_up' WHEN change_pct <= -2 THEN 'shock_down'
        ELSE 'elevated' END AS regime,
    tick_id, quoted_at, price, base_quote, change_pct
FROM moves
WHERE base_quote > 0 AND abs(change_pct) >= 1
QUALIFY row_number() OVER (
    PARTITION BY market_id, alert_date, regime ORDER BY quoted_at, tick_id
) = 1
