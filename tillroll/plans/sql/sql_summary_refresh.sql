SELECT 'monthly_store_payments' AS dataset, date_trunc('month', txn_ts)::DATE AS sale_month,
       store_type, payment_method, NULL::VARCHAR AS promotion,
       count(*) AS total_transactions, sum(total_cost)::DOUBLE AS total_revenue,
       count(DISTINCT customer_name) AS customer_count
FROM pos_transactions
GROUP BY ALL
UNION ALL
SELECT 'store_discounts', NULL, store_type, NULL, promotion,
       count(*), sum(total_cost)::DOUBLE, count(DISTINCT customer_name)
FROM pos_transactions
WHERE discount_applied = 1
GROUP BY store_type, promotion
