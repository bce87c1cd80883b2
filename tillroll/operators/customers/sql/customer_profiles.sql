WITH sales AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY customer_name, city) AS in_city,
        count(*) OVER (PARTITION BY customer_name, payment_method) AS by_method,
        count(*) OVER (PARTITION BY customer_name, store_type) AS in_store_type
    FROM pos_transactions
)
SELECT
    customer_name,
    min(txn_ts) AS first_txn_ts,
    max(txn_ts) AS last_txn_ts,
    count(*) AS total_transactions,
    sum(total_cost)::DOUBLE AS total_revenue,
    avg(total_items) AS avg_basket_size,
    count(DISTINCT txn_ts::DATE) AS active_days,
    count(DISTINCT city) AS city_count,
    first(city ORDER BY in_city DESC, city) AS home_city,
    first(payment_method ORDER BY by_method DESC, payment_method) AS usual_payment_method,
    first(store_type ORDER BY in_store_type DESC, store_type) AS usual_store_type
FROM sales
GROUP BY customer_name
