WITH lines AS (
    SELECT *
    FROM (SELECT *, row_number() OVER () AS basket FROM pos_transactions),
        unnest(string_split(product, ', ')) AS listed(product_name)
    WHERE product_name <> ''
)
SELECT
    product_name,
    (row_number() OVER (ORDER BY count(*) DESC, product_name))::INTEGER AS sales_rank,
    count(*) AS times_listed,
    count(DISTINCT basket) AS basket_count,
    count(DISTINCT customer_name) AS customer_count
FROM lines
GROUP BY product_name
QUALIFY sales_rank <= 20
