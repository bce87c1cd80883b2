-- Discounted sales and their customers per store type and promotion, over all time.
SELECT store_type,
       promotion,
       count(*) AS total_transactions,
       double(sum(total_cost)) AS total_revenue,
       count(DISTINCT customer_name) AS customer_count
FROM pos_transactions
WHERE discount_applied = 1
GROUP BY ALL
