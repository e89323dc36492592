WITH RECURSIVE linked AS (
    SELECT market_id, peer_id FROM ${bloc_correlations} WHERE correlation >= 0.7
), reach (market_id, origin) AS (
    SELECT DISTINCT market_id, market_id FROM silver_fx
    UNION
    SELECT peer_id, origin FROM reach JOIN linked USING (market_id) WHERE origin < peer_id
), members AS (
    SELECT market_id, min(origin) AS group_id FROM reach GROUP BY market_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM linked WHERE linked.market_id = members.market_id) AS links
FROM members
