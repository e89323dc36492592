-- Each tick with a time and a finite price above zero, once.
SELECT DISTINCT tick_id, market_id, quoted_at, price
FROM fx_ticks
WHERE quoted_at IS NOT NULL AND isfinite(price) AND price > 0
