WITH lines AS (
    SELECT *
    FROM pos_transactions, unnest(string_split(product, ', ')) AS listed(product_name)
    WHERE product_name <> ''
),
ranked AS (
    SELECT
        store_type,
        product_name,
        count(*) AS times_listed,
        sum(count(*)) OVER (PARTITION BY store_type ORDER BY count(*) DESC, product_name) AS so_far,
        sum(count(*)) OVER (PARTITION BY store_type) AS total
    FROM lines
    GROUP BY store_type, product_name
)
SELECT
    * EXCLUDE (so_far, total),
    so_far / total AS cumulative_share,
    CASE
        WHEN (so_far - times_listed) * 100 < 80 * total THEN 'A'
        WHEN (so_far - times_listed) * 100 < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
