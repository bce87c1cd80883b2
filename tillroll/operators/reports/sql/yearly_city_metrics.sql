SELECT
    city,
    year(txn_ts)::INTEGER AS year,
    count(*) AS total_transactions,
    sum(total_cost)::DOUBLE AS total_revenue
FROM pos_transactions
GROUP BY ALL
ORDER BY year, city
