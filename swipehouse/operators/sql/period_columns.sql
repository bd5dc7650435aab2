SELECT *, year(transaction_date)::INT AS year, month(transaction_date)::INT AS month
FROM card_transactions
