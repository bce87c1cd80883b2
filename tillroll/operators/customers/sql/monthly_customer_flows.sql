WITH active AS (
    SELECT DISTINCT customer_name, date_trunc('month', txn_ts)::DATE AS sale_month
    FROM pos_transactions
),
this_month AS (
    SELECT *, sale_month = min(sale_month) OVER (PARTITION BY customer_name) AS is_new FROM active
),
last_month AS (
    SELECT customer_name, (sale_month + INTERVAL 1 MONTH)::DATE AS sale_month, true AS was_active
    FROM active
),
calendar AS (
    SELECT unnest(generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH))::DATE
        AS sale_month
    FROM active
)
SELECT
    sale_month,
    count(is_new) AS active_customers,
    count(*) FILTER (is_new) AS new_customers,
    count(is_new) FILTER (was_active) AS retained_customers,
    count(*) FILTER (NOT is_new AND was_active IS NULL) AS returning_customers,
    count(*) FILTER (was_active AND is_new IS NULL) AS lapsed_customers
FROM calendar
LEFT JOIN (FROM this_month FULL JOIN last_month USING (customer_name, sale_month))
    USING (sale_month)
GROUP BY sale_month
