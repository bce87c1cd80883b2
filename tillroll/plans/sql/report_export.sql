WITH customers AS (
    SELECT sum(total_cost) AS spend, count(*) FILTER (promotion <> 'None') AS promoted
    FROM pos_transactions
    GROUP BY customer_name
),
biggest AS (FROM customers ORDER BY spend DESC LIMIT 20),
sales AS (SELECT *, year(txn_ts) AS year FROM pos_transactions)
SELECT 'top_customers' AS dataset, count(*) AS row_count, sum(spend)::DOUBLE AS total_revenue
FROM biggest
UNION ALL SELECT 'loyalty_score', count(*), NULL FROM biggest
UNION ALL SELECT 'promo_response', count(*), NULL FROM customers WHERE promoted >= 5
UNION ALL SELECT 'city_metrics', count(DISTINCT city), sum(total_cost) FROM sales
UNION ALL SELECT 'yoy_city', count(DISTINCT (city, year)), sum(total_cost) FROM sales
UNION ALL SELECT 'payment_metrics', count(DISTINCT payment_method), sum(total_cost) FROM sales
UNION ALL SELECT 'yoy_payment', count(DISTINCT (payment_method, year)), sum(total_cost) FROM sales
UNION ALL SELECT 'avg_tx_by_payment', count(DISTINCT payment_method), NULL FROM sales
