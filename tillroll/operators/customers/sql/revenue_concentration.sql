WITH customers AS (
    SELECT
        sum(total_cost) AS spend,
        row_number() OVER (ORDER BY sum(total_cost) DESC, customer_name) - 1 AS place,
        count(*) OVER () AS everyone
    FROM pos_transactions
    GROUP BY customer_name
)
SELECT
    (1 + 100 * place // everyone)::INTEGER AS band,
    count(*) AS customer_count,
    min(spend)::DOUBLE AS min_spend,
    sum(spend)::DOUBLE AS total_revenue,
    (sum(sum(spend)) OVER (ORDER BY band))::DOUBLE / nullif(sum(sum(spend)) OVER (), 0)
        AS cumulative_share
FROM customers
GROUP BY band
