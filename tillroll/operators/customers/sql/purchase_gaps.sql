WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY customer_name ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer_name, txn_ts::DATE AS day FROM pos_transactions)
)
SELECT
    customer_name,
    count(gap) AS gap_count,
    avg(gap) AS mean_gap_days,
    median(gap) AS median_gap_days,
    max(gap)::INTEGER AS max_gap_days,
    DATE '2025-07-21' - max(day) > max(gap) AS overdue
FROM gaps
GROUP BY customer_name
HAVING gap_count > 0
