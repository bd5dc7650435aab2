SELECT merchant_id,
       count(DISTINCT card_number) AS cards,
       count(DISTINCT card_number)
           FILTER (transaction_date < first_fraud AND transaction_date >= first_fraud - INTERVAL 720 HOURS)
           AS defrauded_cards,
       defrauded_cards / cards AS defrauded_share
FROM (
    SELECT *, min(transaction_date) FILTER (fraud_flag) OVER (PARTITION BY card_number) AS first_fraud
    FROM card_transactions
)
WHERE fraud_flag IS NOT TRUE
GROUP BY merchant_id
