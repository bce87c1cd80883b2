WITH lines AS (
    SELECT product_name, (total_cost < 0)::INTEGER AS refund
    FROM pos_transactions,
        unnest(list_distinct(string_split(product, ', '))) AS listed(product_name)
    WHERE product_name <> ''
)
SELECT
    product_name,
    count(*) AS basket_count,
    sum(refund)::BIGINT AS refund_count,
    avg(refund) AS return_rate,
    avg(refund) / nullif((SELECT avg(refund) FROM lines), 0) AS return_index
FROM lines
GROUP BY product_name
