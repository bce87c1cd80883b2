WITH rates AS (
    SELECT
        customer_name,
        count(*) FILTER (promotion <> 'None') AS promo_transactions,
        count(*) AS total_transactions,
        round_even(100 * promo_transactions / total_transactions * 100, 0) / 100
            AS promo_response_rate
    FROM pos_transactions
    GROUP BY customer_name
)
SELECT
    *,
    CASE
        WHEN promo_response_rate >= 75 THEN 'Highly Responsive'
        WHEN promo_response_rate >= 50 THEN 'Moderately Responsive'
        ELSE 'Low Responsive'
    END AS category
FROM rates
WHERE promo_transactions >= 5
ORDER BY promo_response_rate DESC, customer_name
