SELECT * REPLACE (upper(transaction_status) AS transaction_status) FROM warehouse_transactions
