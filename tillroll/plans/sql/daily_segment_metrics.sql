SELECT
    txn_ts::DATE AS metric_date,
    customer_category,
    count(*) AS total_transactions,
    sum(total_cost)::DOUBLE AS total_revenue,
    avg(total_items) AS avg_basket_size,
    count(*) FILTER (discount_applied = 1) AS discount_txn_count
FROM pos_transactions
GROUP BY metric_date, customer_category
