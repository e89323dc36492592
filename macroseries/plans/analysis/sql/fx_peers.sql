SELECT market_id,
    row_number() OVER (PARTITION BY market_id ORDER BY correlation DESC, peer_id) AS position,
    peer_id, common_days, correlation
FROM ${bloc_correlations}
QUALIFY position <= 3
