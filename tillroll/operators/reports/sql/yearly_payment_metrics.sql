SELECT
    year(txn_ts)::INTEGER AS year,
    payment_method,
    count(*) AS total_transactions,
    sum(total_cost)::DOUBLE AS total_revenue
FROM pos_transactions
GROUP BY ALL
ORDER BY year, payment_method
