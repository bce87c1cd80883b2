SELECT
    txn_ts::DATE AS metric_date,
    city,
    count(*) AS total_transactions,
    sum(total_cost)::DOUBLE AS total_revenue,
    total_revenue / total_transactions AS avg_transaction_value,
    bool_or(txn_ts::DATE IN (SELECT txn_ts::DATE FROM pos_arrivals)) AS rewritten
FROM (FROM pos_transactions UNION ALL BY NAME FROM pos_arrivals)
GROUP BY metric_date, city
