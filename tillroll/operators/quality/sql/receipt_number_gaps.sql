SELECT
    transaction_id + 1 AS first_missing,
    lead(transaction_id) OVER (ORDER BY transaction_id) - 1 AS last_missing,
    last_missing - transaction_id AS missing_count
FROM (SELECT DISTINCT transaction_id FROM pos_transactions)
QUALIFY missing_count > 0
