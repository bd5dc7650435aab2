SELECT * REPLACE (year(transaction_date)::INT AS year, month(transaction_date)::INT AS month)
FROM warehouse_transactions
WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY updated_at DESC NULLS LAST, card_id, card_number, card_holder_name, card_type, card_expiry, cvv_code,
             issuer_bank_name, card_issuer_id, transaction_amount, transaction_date, merchant_id, transaction_status,
             transaction_type, payment_method, card_country, billing_address, shipping_address, fraud_flag,
             fraud_alert_sent, created_at
) = 1
