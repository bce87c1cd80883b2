SELECT
    grouping(year, city, payment_method, customer_category)::INTEGER AS rollup_level,
    year,
    city,
    payment_method,
    customer_category,
    count(*) AS total_transactions,
    sum(total_cost)::DOUBLE AS total_revenue,
    count(DISTINCT customer_name) AS customer_count
FROM (SELECT *, year(txn_ts)::INTEGER AS year FROM pos_transactions)
GROUP BY CUBE (year, city, payment_method, customer_category)
HAVING count(*) > 0
