SELECT
    txn_ts::DATE AS metric_date,
    promotion,
    count(*) AS total_transactions,
    sum(total_cost)::DOUBLE AS total_revenue,
    avg(total_items) AS avg_basket_size
FROM pos_transactions
WHERE promotion <> 'None'
GROUP BY metric_date, promotion
