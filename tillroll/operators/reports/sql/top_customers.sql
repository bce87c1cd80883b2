SELECT
    customer_name,
    min(city) AS city,
    sum(total_cost)::DOUBLE AS total_revenue,
    count(*) AS total_transactions,
    max(txn_ts) AS last_txn_ts
FROM pos_transactions
GROUP BY customer_name
ORDER BY sum(total_cost) DESC, customer_name
LIMIT 20
