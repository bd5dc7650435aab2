SELECT * FROM warehouse_transactions
