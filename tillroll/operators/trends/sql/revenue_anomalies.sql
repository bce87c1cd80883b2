WITH days AS (
    SELECT city, txn_ts::DATE AS metric_date, sum(total_cost) AS revenue
    FROM pos_transactions
    GROUP BY ALL
)
SELECT
    days.city,
    days.metric_date,
    days.revenue::DOUBLE AS total_revenue,
    count(*)::INTEGER AS baseline_days,
    avg(earlier.revenue) AS baseline_mean,
    stddev_samp(earlier.revenue) AS baseline_stddev,
    (total_revenue - baseline_mean) / baseline_stddev AS z_score
FROM days
JOIN days AS earlier
    ON earlier.city = days.city AND days.metric_date - earlier.metric_date BETWEEN 1 AND 28
GROUP BY days.city, days.metric_date, days.revenue
HAVING baseline_days >= 14 AND min(earlier.revenue) < max(earlier.revenue) AND abs(z_score) > 3
