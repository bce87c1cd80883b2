WITH lines AS (
    SELECT *
    FROM pos_transactions, unnest(string_split(product, ', ')) AS listed(product_name)
    WHERE product_name <> ''
),
cells AS (
    SELECT product_name, month(txn_ts)::INTEGER AS month_of_year, count(*) AS listed
    FROM lines
    GROUP BY ALL
),
products AS (SELECT product_name, sum(listed) AS product_total FROM cells GROUP BY ALL),
months AS (SELECT month_of_year, sum(listed) AS month_total FROM cells GROUP BY ALL),
grid AS (
    SELECT *, coalesce(listed, 0) AS times_listed
    FROM (SELECT *, unnest(range(1, 13))::INTEGER AS month_of_year FROM products)
    JOIN months USING (month_of_year)
    LEFT JOIN cells USING (product_name, month_of_year)
)
SELECT
    product_name,
    month_of_year,
    times_listed,
    times_listed / month_total / (product_total / sum(times_listed) OVER ()) AS seasonal_index,
    row_number() OVER (
        PARTITION BY product_name ORDER BY times_listed / month_total DESC, month_of_year
    ) = 1 AS is_peak
FROM grid
