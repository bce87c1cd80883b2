SELECT
    txn_ts::DATE AS metric_date,
    payment_method,
    count(*) AS total_transactions,
    sum(total_cost)::DOUBLE AS total_revenue,
    total_revenue / total_transactions AS avg_transaction_value
FROM pos_transactions
GROUP BY metric_date, payment_method
