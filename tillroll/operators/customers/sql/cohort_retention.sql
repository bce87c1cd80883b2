WITH sales AS (
    SELECT
        *,
        date_trunc('month', min(txn_ts) OVER (PARTITION BY customer_name))::DATE AS cohort_month
    FROM pos_transactions
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_name) AS cohort_size FROM sales GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, txn_ts)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_name) AS active_customers,
    active_customers / cohort_size AS retention,
    sum(total_cost)::DOUBLE AS total_revenue,
    (sum(sum(total_cost)) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE
        / cohort_size AS cumulative_value
FROM sales
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
