SELECT transaction_id, 'width' AS rule, column_name, length(content)::INT AS actual_length
FROM warehouse_transactions UNPIVOT (content FOR column_name IN (
    card_id, card_number, card_holder_name, card_type, card_expiry, cvv_code, issuer_bank_name, merchant_id,
    transaction_status, transaction_type, payment_method, card_country, billing_address, shipping_address
))
WHERE length(content) > CASE WHEN column_name = 'cvv_code' THEN 3
                             WHEN column_name = 'card_number' THEN 16
                             WHEN column_name IN ('merchant_id', 'card_country') THEN 50
                             WHEN column_name IN ('card_holder_name', 'issuer_bank_name') THEN 100
                             WHEN column_name IN ('billing_address', 'shipping_address') THEN 255
                             ELSE 20 END
