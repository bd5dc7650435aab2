WITH stored AS (SELECT * EXCLUDE (year, month) FROM warehouse_transactions WHERE transaction_id IS NOT NULL)
SELECT transaction_id, 'primary_key' AS rule, 'transaction_id' AS column_name,
       count(*) AS row_count, count(DISTINCT s) AS version_count
FROM stored s
GROUP BY transaction_id
HAVING count(*) > 1
