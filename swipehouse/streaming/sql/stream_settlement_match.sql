SELECT o.change_id, o.transaction_id, o.changed_at AS opened_at, o.transaction_amount AS pending_amount,
       s.changed_at AS settled_at, s.transaction_status AS settled_status, s.transaction_amount AS settled_amount
FROM transaction_changes o
LEFT JOIN (SELECT * FROM transaction_changes WHERE op = 'update' AND transaction_status IN ('Completed', 'Failed')) s
       ON s.transaction_id = o.transaction_id
      AND s.changed_at BETWEEN o.changed_at AND o.changed_at + INTERVAL 168 HOURS
WHERE o.op = 'insert' AND o.transaction_status = 'Pending'
QUALIFY row_number() OVER (PARTITION BY o.change_id ORDER BY s.change_id) = 1
