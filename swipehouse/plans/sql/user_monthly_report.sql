WITH RECURSIVE homes AS (
    SELECT DISTINCT card_id, nullif(lower(trim(card_holder_name, ' ')), '') AS name,
           nullif(lower(trim(billing_address, ' ')), '') AS address
    FROM warehouse_transactions WHERE card_id IS NOT NULL
), links AS (
    SELECT DISTINCT one.card_id, other.card_id AS neighbour FROM homes one JOIN homes other USING (name, address)
), reached(card_id, origin) AS (
    SELECT card_id, card_id FROM homes
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (card_id)
), users AS (
    SELECT card_id, min(origin) AS user_id FROM reached GROUP BY card_id
)
SELECT user_id, count(DISTINCT card_id) AS card_count, sum(transaction_amount) AS total_spent,
       count(transaction_id) AS transaction_count, avg(transaction_amount) AS avg_transaction_amount,
       2025 AS year, 12 AS month
FROM warehouse_transactions LEFT JOIN users USING (card_id)
WHERE date_trunc('month', transaction_date) = TIMESTAMP '2025-12-01'
GROUP BY user_id
