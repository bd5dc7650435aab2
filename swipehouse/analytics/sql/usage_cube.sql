SELECT month, card_type, card_country, payment_method,
       sum(transaction_amount) AS total_spent,
       count(*) AS transaction_count,
       avg(transaction_amount) AS avg_transaction_amount,
       count(DISTINCT card_number) AS active_cards
FROM (SELECT *, strftime(transaction_date, '%Y-%m') AS month FROM card_transactions)
GROUP BY CUBE (month, card_type, card_country, payment_method)
HAVING count(*) > 0
