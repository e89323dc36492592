SELECT market_id, count(*) AS days, count(*) FILTER (breach) AS breaches,
    2 * breaches * ln(greatest(breaches, 1) / days / 0.01)
        + 2 * (days - breaches) * ln(greatest(days - breaches, 1) / days / 0.99)
        AS likelihood_ratio,
    CASE WHEN likelihood_ratio <= 3.841459 THEN 'sound'
        WHEN 100 * breaches > days THEN 'too_low' ELSE 'too_high' END AS verdict
FROM ${fx_value_at_risk}
GROUP BY market_id
