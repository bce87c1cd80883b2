WITH labelled AS (
    SELECT 'daily_city_metrics' AS dataset, city AS dimension_value, * FROM pos_transactions
    UNION ALL
    SELECT 'payment_behavior', payment_method, * FROM pos_transactions
    UNION ALL
    SELECT 'customer_segment_metrics', customer_category, * FROM pos_transactions
    UNION ALL
    SELECT 'promo_effectiveness', promotion, * FROM pos_transactions WHERE promotion <> 'None'
)
SELECT
    dataset,
    txn_ts::DATE AS metric_date,
    dimension_value,
    count(*) AS total_transactions,
    sum(total_cost)::DOUBLE AS total_revenue,
    avg(total_cost) FILTER (dataset IN ('daily_city_metrics', 'payment_behavior'))
        AS avg_transaction_value,
    avg(total_items) FILTER (dataset IN ('customer_segment_metrics', 'promo_effectiveness'))
        AS avg_basket_size,
    if(dataset = 'customer_segment_metrics', count(*) FILTER (discount_applied = 1), NULL)
        AS discount_txn_count
FROM labelled
GROUP BY dataset, metric_date, dimension_value
