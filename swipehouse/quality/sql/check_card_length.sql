SELECT transaction_id, 'card_length' AS rule, 'card_number' AS column_name, strlen(card_number)::INT AS byte_length
FROM warehouse_transactions
WHERE strlen(card_number) != 16
