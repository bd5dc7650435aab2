WITH states AS (
    SELECT DISTINCT transaction_id, change_id, changed_at,
           if(op = 'delete', 'DELETED', upper(transaction_status)) AS state
    FROM transaction_changes
), run_starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY transaction_id ORDER BY change_id)
), moves AS (
    SELECT lag(state) OVER in_order AS from_status, state AS to_status,
           epoch(changed_at - lag(changed_at) OVER in_order) AS waited
    FROM run_starts
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY change_id)
)
SELECT from_status, to_status, count(*) AS transitions, avg(waited) AS avg_wait_seconds, max(waited) AS max_wait_seconds
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
