SELECT r.transaction_id AS refund_id, r.card_number, r.merchant_id, r.transaction_amount AS refund_amount,
       p.transaction_id AS purchase_id, p.transaction_date AS purchase_date, p.transaction_amount AS purchase_amount,
       r.transaction_amount > p.transaction_amount AS exceeds_purchase
FROM card_transactions r
LEFT JOIN (SELECT * FROM card_transactions WHERE transaction_type = 'Purchase' AND transaction_status = 'Completed') p
       ON p.card_number = r.card_number AND p.merchant_id = r.merchant_id AND p.transaction_date <= r.transaction_date
WHERE r.transaction_type = 'Refund'
QUALIFY row_number() OVER (PARTITION BY r.transaction_id ORDER BY p.transaction_date DESC, p.transaction_id DESC) = 1
