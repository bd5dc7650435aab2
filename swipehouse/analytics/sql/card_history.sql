WITH marked AS (
    SELECT *, [card_number, card_expiry, card_holder_name, card_country, billing_address] AS details,
           details IS DISTINCT FROM lag(details) OVER in_order AS starts
    FROM card_transactions
    WINDOW in_order AS (PARTITION BY card_id ORDER BY transaction_date, transaction_id)
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY card_id ORDER BY transaction_date, transaction_id))::INT AS version
    FROM marked
)
SELECT card_id, version, card_number, card_expiry, card_holder_name, card_country, billing_address,
       min(transaction_date) AS valid_from,
       lead(min(transaction_date)) OVER (PARTITION BY card_id ORDER BY version) AS valid_to,
       count(*) AS transaction_count
FROM numbered
GROUP BY card_id, version, card_number, card_expiry, card_holder_name, card_country, billing_address
