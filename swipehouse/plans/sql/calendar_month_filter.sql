SELECT * FROM warehouse_transactions WHERE strftime(transaction_date, '%Y-%m') = '2025-12'
