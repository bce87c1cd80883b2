WITH years AS (
    SELECT
        dimension,
        dimension_value,
        year(txn_ts)::INTEGER AS year,
        count(*) AS sales,
        sum(total_cost) AS revenue
    FROM (
        SELECT 'city' AS dimension, city AS dimension_value, * FROM pos_transactions
        UNION ALL
        SELECT 'payment_method', payment_method, * FROM pos_transactions
    )
    GROUP BY ALL
)
SELECT
    dimension,
    dimension_value,
    year,
    years.sales AS total_transactions,
    years.revenue::DOUBLE AS total_revenue,
    (years.sales - earlier.sales) / earlier.sales AS transaction_growth,
    (years.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0) AS revenue_growth
FROM years
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM years) AS earlier
    USING (dimension, dimension_value, year)
