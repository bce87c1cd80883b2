WITH days AS (
    SELECT city, txn_ts::DATE AS metric_date, sum(total_cost) AS revenue
    FROM pos_transactions
    GROUP BY ALL
),
calendar AS (
    SELECT
        city,
        unnest(generate_series(min(metric_date), max(metric_date), INTERVAL 1 DAY))::DATE
            AS metric_date
    FROM days
    GROUP BY city
),
filled AS (
    SELECT city, metric_date, coalesce(revenue, 0) AS revenue
    FROM calendar
    LEFT JOIN days USING (city, metric_date)
)
SELECT
    city,
    metric_date,
    revenue::DOUBLE AS total_revenue,
    (sum(revenue) OVER (by_day ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
    (sum(revenue) OVER (by_day ROWS 27 PRECEDING))::DOUBLE AS revenue_28d,
    (sum(revenue) OVER (PARTITION BY city, year(metric_date) ORDER BY metric_date))::DOUBLE
        AS revenue_ytd
FROM filled
WINDOW by_day AS (PARTITION BY city ORDER BY metric_date)
