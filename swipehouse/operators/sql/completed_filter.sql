SELECT * FROM warehouse_transactions WHERE transaction_status = 'Completed'
