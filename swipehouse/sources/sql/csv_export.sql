SELECT * REPLACE (
    nullif(card_id, '') AS card_id,
    nullif(card_number, '') AS card_number,
    nullif(card_holder_name, '') AS card_holder_name,
    nullif(card_type, '') AS card_type,
    nullif(card_expiry, '') AS card_expiry,
    nullif(cvv_code, '') AS cvv_code,
    nullif(issuer_bank_name, '') AS issuer_bank_name,
    date_trunc('second', transaction_date) AS transaction_date,
    nullif(merchant_id, '') AS merchant_id,
    nullif(transaction_status, '') AS transaction_status,
    nullif(transaction_type, '') AS transaction_type,
    nullif(payment_method, '') AS payment_method,
    nullif(card_country, '') AS card_country,
    nullif(billing_address, '') AS billing_address,
    nullif(shipping_address, '') AS shipping_address,
    date_trunc('second', created_at) AS created_at,
    date_trunc('second', updated_at) AS updated_at
)
FROM card_transactions
