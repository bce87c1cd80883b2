WITH customers AS (
    SELECT
        customer_name,
        (DATE '2025-07-21' - max(txn_ts)::DATE)::INTEGER AS recency_days,
        count(*) AS total_transactions,
        sum(total_cost)::DOUBLE AS total_revenue,
        count(*) OVER () AS everyone
    FROM pos_transactions
    GROUP BY customer_name
)
SELECT
    * EXCLUDE (everyone),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY total_transactions) - 1) // everyone)::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // everyone)::INTEGER AS m_score
FROM customers
