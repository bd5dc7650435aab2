SELECT * REPLACE (2025 AS year, 12 AS month)
FROM warehouse_transactions
WHERE strftime(transaction_date, '%Y-%m') = '2025-12'
