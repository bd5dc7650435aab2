WITH sides AS (
    SELECT true AS at_source, year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
           transaction_id, transaction_amount::DECIMAL(18, 2) AS amount
    FROM card_transactions
    UNION ALL
    SELECT false, year, month, transaction_id, transaction_amount::DECIMAL(18, 2) FROM warehouse_transactions
)
SELECT year, month,
       count(*) FILTER (at_source) AS source_rows,
       count(*) FILTER (NOT at_source) AS warehouse_rows,
       count(DISTINCT transaction_id) FILTER (NOT at_source) AS warehouse_ids,
       coalesce(sum(amount) FILTER (at_source), 0)::DECIMAL(18, 2) AS source_amount,
       coalesce(sum(amount) FILTER (NOT at_source), 0)::DECIMAL(18, 2) AS warehouse_amount,
       CASE WHEN warehouse_rows = 0 THEN 'not_loaded'
            WHEN source_rows = warehouse_rows AND source_rows = warehouse_ids AND source_amount = warehouse_amount
                 THEN 'balanced'
            ELSE 'differs' END AS state
FROM sides
GROUP BY year, month
