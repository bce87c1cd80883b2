WITH lines AS (
    SELECT *
    FROM pos_transactions, unnest(string_split(product, ', ')) AS listed(product_name)
    WHERE product_name <> ''
)
SELECT
    city,
    season,
    product_name,
    (row_number() OVER (market ORDER BY count(*) DESC, product_name))::INTEGER AS sales_rank,
    count(*) AS times_listed,
    count(*) / sum(count(*)) OVER market AS share
FROM lines
GROUP BY city, season, product_name
WINDOW market AS (PARTITION BY city, season)
QUALIFY sales_rank <= 10
