WITH RECURSIVE cards AS (
    SELECT card_number, bool_or(fraud_flag IS TRUE) AS flagged FROM card_transactions GROUP BY ALL
), addresses AS (
    SELECT DISTINCT card_number, nullif(lower(trim(shipping_address, ' ')), '') AS address FROM card_transactions
), links AS (
    SELECT DISTINCT a.card_number AS card, b.card_number AS other FROM addresses a JOIN addresses b USING (address)
), reached(card, hops, origin) USING KEY (card) AS (
    SELECT card_number, 0, card_number FROM cards WHERE flagged
    UNION ALL
    SELECT other, min(hops) + 1, min(origin)
    FROM reached JOIN links USING (card)
    WHERE other NOT IN (SELECT card FROM recurring.reached)
    GROUP BY other
)
SELECT card_number, hops, origin AS nearest_flagged_card
FROM cards LEFT JOIN reached ON card = card_number
