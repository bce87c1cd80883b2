WITH lines AS (
    SELECT *
    FROM pos_transactions, unnest(string_split(product, ', ')) AS listed(product_name)
    WHERE product_name <> ''
),
days AS (SELECT DISTINCT product_name, customer_name, txn_ts::DATE AS day FROM lines),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY product_name, customer_name ORDER BY day) AS gap
    FROM days
)
SELECT
    product_name,
    count(DISTINCT customer_name) AS buyer_count,
    count(DISTINCT customer_name) FILTER (gap IS NOT NULL) AS repeat_buyers,
    repeat_buyers / buyer_count AS repurchase_rate,
    median(gap) AS median_gap_days
FROM gaps
GROUP BY product_name
