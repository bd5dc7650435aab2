WITH RECURSIVE ends AS (
    SELECT ['card', card_number] AS card, ['merchant', merchant_id] AS merchant, fraud_flag FROM card_transactions
), edges AS (
    SELECT node, neighbour, count(*) / sum(count(*)) OVER (PARTITION BY node) AS share
    FROM (SELECT card AS node, merchant AS neighbour FROM ends UNION ALL SELECT merchant, card FROM ends)
    GROUP BY node, neighbour
), seeds AS (
    SELECT card AS node, 1 / count(*) OVER () AS base FROM ends WHERE fraud_flag GROUP BY card
), bases AS (
    SELECT DISTINCT node, coalesce(base, 0) AS base FROM edges LEFT JOIN seeds USING (node)
), scores(step, node, score) AS (
    SELECT 0, node, base FROM bases
    UNION ALL
    SELECT step + 1, b.node, 0.15 * b.base + 0.85 * sum(score * share)
    FROM scores s JOIN edges e ON e.node = s.node JOIN bases b ON b.node = e.neighbour
    WHERE step < 10
    GROUP BY step, b.node, b.base
)
SELECT node[1] AS node_type, node[2] AS node_id, score AS risk_score FROM scores WHERE step = 10
