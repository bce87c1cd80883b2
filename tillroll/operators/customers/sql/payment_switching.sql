WITH moves AS (
    SELECT
        customer_name,
        lag(payment_method) OVER (
            PARTITION BY customer_name ORDER BY txn_ts, transaction_id, payment_method
        ) AS from_method,
        payment_method AS to_method
    FROM pos_transactions
)
SELECT
    from_method,
    to_method,
    count(*) AS move_count,
    count(DISTINCT customer_name) AS customer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_method) AS probability
FROM moves
WHERE from_method IS NOT NULL
GROUP BY from_method, to_method
