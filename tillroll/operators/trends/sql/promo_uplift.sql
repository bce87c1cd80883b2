WITH sides AS (
    SELECT
        customer_category,
        promotion,
        count(*) AS sales,
        avg(total_cost) AS mean,
        var_samp(total_cost) / count(*) AS squared_error
    FROM pos_transactions
    GROUP BY ALL
)
SELECT
    customer_category,
    sides.promotion,
    sides.sales AS promo_transactions,
    coalesce(plain.sales, 0) AS base_transactions,
    sides.mean AS promo_mean,
    plain.mean AS base_mean,
    sides.mean - plain.mean AS uplift,
    sqrt(sides.squared_error + plain.squared_error) AS standard_error
FROM sides
LEFT JOIN (FROM sides WHERE promotion = 'None') AS plain USING (customer_category)
WHERE sides.promotion <> 'None'
