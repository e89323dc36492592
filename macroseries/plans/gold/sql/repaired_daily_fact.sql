WITH mended AS (
    SELECT market_id, obs_date, coalesce(local_median, q.fx_quote) AS fx_quote,
        q.fx_quote AS raw_value, local_median IS NOT NULL AS repaired
    FROM silver_fx q
    LEFT JOIN (FROM ${bad_print_screen} WHERE series_kind = 'fx') USING (market_id, obs_date)
),
silver_fx AS (SELECT market_id, obs_date, fx_quote FROM mended)
SELECT fact.*, raw_value, repaired
FROM ${daily_fx_fact} fact JOIN mended USING (market_id, obs_date)
