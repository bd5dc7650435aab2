WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(card_expiry, '\d{4}-\d\d-\d\d') AND card_expiry NOT LIKE '0000%'
                     THEN try_cast(card_expiry AS DATE)
                WHEN regexp_full_match(card_expiry, '\d\d/\d\d')
                     THEN last_day(try_cast('20' || card_expiry[4:5] || '-' || card_expiry[1:2] || '-01' AS DATE))
           END AS expiry
    FROM card_transactions
), findings AS (
    SELECT transaction_id, unnest([
        CASE WHEN transaction_status NOT IN ('Completed', 'Pending', 'Failed') THEN 'unknown_status' END,
        CASE WHEN transaction_type NOT IN ('Purchase', 'Refund', 'Withdrawal') THEN 'unknown_type' END,
        CASE WHEN payment_method NOT IN ('Online', 'In-Store', 'Mobile') THEN 'unknown_method' END,
        CASE WHEN transaction_amount <= 0 THEN 'amount_not_positive' END,
        CASE WHEN fraud_alert_sent AND fraud_flag IS NOT TRUE THEN 'alert_without_flag' END,
        CASE WHEN updated_at < created_at THEN 'updated_before_created' END,
        CASE WHEN expiry IS NULL THEN 'expiry_unreadable' END,
        CASE WHEN transaction_date::DATE > expiry THEN 'card_expired' END
    ]) AS rule
    FROM dated
)
SELECT * FROM findings WHERE rule IS NOT NULL
