WITH sorted AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month, payment_method,
           count(*) AS n, list(transaction_amount ORDER BY transaction_amount) AS amounts
    FROM card_transactions
    GROUP BY ALL
)
SELECT month, payment_method, n AS transaction_count,
       amounts[(50 * n + 99) // 100] AS p50,
       amounts[(90 * n + 99) // 100] AS p90,
       amounts[(99 * n + 99) // 100] AS p99,
       amounts[n] AS max_amount
FROM sorted
