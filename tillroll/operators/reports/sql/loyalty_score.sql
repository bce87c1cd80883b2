WITH customers AS (
    SELECT
        customer_name,
        count(*) AS total_transactions,
        max(txn_ts) AS last_txn_ts,
        (DATE '2025-07-21' - last_txn_ts::DATE)::INTEGER AS days_since_last_purchase
    FROM pos_transactions
    GROUP BY customer_name
)
SELECT
    *,
    round_even(total_transactions / nullif(1 + days_since_last_purchase, 0) * 100, 0) / 100
        AS loyalty_score
FROM customers
ORDER BY loyalty_score DESC NULLS LAST, customer_name
LIMIT 20
