WITH winners AS (
    SELECT DISTINCT ON (transaction_id) * EXCLUDE (arrival_id, arrived_at)
    FROM pos_arrivals
    ORDER BY arrived_at DESC, arrival_id DESC
)
SELECT *, 'kept' AS outcome FROM pos_transactions ANTI JOIN winners USING (transaction_id)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN pos_transactions USING (transaction_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN pos_transactions USING (transaction_id)
