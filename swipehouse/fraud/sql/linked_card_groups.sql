WITH RECURSIVE cards AS (
    SELECT card_number, bool_or(fraud_flag IS TRUE) AS flagged FROM card_transactions GROUP BY ALL
), addresses AS (
    SELECT DISTINCT card_number, nullif(lower(trim(shipping_address, ' ')), '') AS address FROM card_transactions
), links AS (
    SELECT DISTINCT a.card_number AS card, b.card_number AS other FROM addresses a JOIN addresses b USING (address)
), reached(card_number, card) AS (
    SELECT card_number, card_number FROM cards
    UNION
    SELECT card_number, other FROM reached JOIN links USING (card)
)
SELECT r.card_number, min(card) AS group_id, count(*) AS group_cards, count(*) FILTER (flagged) AS flagged_cards
FROM reached r JOIN cards c ON c.card_number = r.card
GROUP BY r.card_number
