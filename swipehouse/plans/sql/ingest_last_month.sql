WITH fresh AS (
    SELECT *, 2025 AS year, 12 AS month
    FROM card_transactions
    WHERE strftime(transaction_date, '%Y-%m') = '2025-12'
)
SELECT * FROM warehouse_transactions
WHERE (year = 2025 AND month = 12) IS NOT TRUE OR NOT EXISTS (SELECT 1 FROM fresh)
UNION ALL
SELECT * FROM fresh
