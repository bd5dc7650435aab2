WITH uses AS (
    SELECT card_number, merchant_id, count(*) OVER (PARTITION BY merchant_id) AS cards
    FROM card_transactions
    WHERE transaction_type = 'Purchase' AND transaction_status = 'Completed'
    GROUP BY card_number, merchant_id
)
SELECT a.merchant_id AS merchant_a, b.merchant_id AS merchant_b,
       count(*) AS shared_cards, a.cards AS cards_a, b.cards AS cards_b,
       count(*) * (SELECT count(DISTINCT card_number) FROM uses) / (a.cards * b.cards) AS lift
FROM uses a JOIN uses b ON a.card_number = b.card_number AND a.merchant_id < b.merchant_id
GROUP BY a.merchant_id, b.merchant_id, a.cards, b.cards
HAVING count(*) >= 5
