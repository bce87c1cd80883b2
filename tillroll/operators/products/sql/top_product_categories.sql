WITH lines AS (
    SELECT *
    FROM (SELECT *, row_number() OVER () AS basket FROM pos_transactions),
        unnest(string_split(product, ', ')) AS listed(product_name)
    WHERE product_name <> ''
),
labelled AS (
    SELECT
        basket,
        year(txn_ts)::INTEGER AS year,
        coalesce(
            (
                SELECT min(product_category)
                FROM product_catalog
                WHERE product_catalog.product_name = lines.product_name
            ),
            'Uncategorized'
        ) AS product_category
    FROM lines
)
SELECT
    year,
    product_category,
    count(*) AS times_listed,
    count(DISTINCT basket) AS basket_count,
    count(*) / sum(count(*)) OVER (PARTITION BY year) AS share,
    (rank() OVER (PARTITION BY year ORDER BY count(*) DESC))::INTEGER AS sales_rank
FROM labelled
GROUP BY year, product_category
