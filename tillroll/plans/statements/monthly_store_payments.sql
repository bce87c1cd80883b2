-- Sales and customers per month, store type and payment method.
SELECT trunc(to_date(txn_ts), 'month') AS sale_month,
       store_type,
       payment_method,
       count(*) AS total_transactions,
       double(sum(total_cost)) AS total_revenue,
       count(DISTINCT customer_name) AS customer_count
FROM pos_transactions
GROUP BY ALL
