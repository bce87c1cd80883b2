WITH lines AS (
    SELECT *
    FROM (SELECT *, row_number() OVER () AS basket FROM pos_transactions),
        unnest(string_split(product, ', ')) AS listed(product_name)
    WHERE product_name <> ''
),
held AS MATERIALIZED (
    SELECT basket, product_name, count(*) OVER (PARTITION BY product_name) AS baskets
    FROM lines
    GROUP BY basket, product_name
)
SELECT
    a.product_name AS product_a,
    b.product_name AS product_b,
    count(*) AS basket_count,
    count(*) / (SELECT count(*) FROM pos_transactions) AS support,
    count(*) / a.baskets AS confidence_a_to_b,
    count(*) / b.baskets AS confidence_b_to_a,
    count(*) * (SELECT count(*) FROM pos_transactions) / (a.baskets * b.baskets) AS lift
FROM held AS a
JOIN held AS b ON a.basket = b.basket AND a.product_name < b.product_name
GROUP BY product_a, product_b, a.baskets, b.baskets
HAVING count(*) >= 5
