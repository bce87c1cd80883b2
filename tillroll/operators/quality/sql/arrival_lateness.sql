WITH delays AS (
    SELECT
        arrived_at::DATE AS arrival_date,
        txn_ts::DATE AS sale_date,
        total_cost,
        date_diff('second', date_trunc('second', txn_ts), date_trunc('second', arrived_at)) AS delay
    FROM pos_arrivals
),
ranked AS (
    SELECT
        *,
        100 * count(*) OVER (PARTITION BY arrival_date ORDER BY delay)
            >= 95 * count(*) OVER (PARTITION BY arrival_date) AS covers
    FROM delays
)
SELECT
    arrival_date,
    count(*) AS row_count,
    count(*) FILTER (sale_date < arrival_date) AS late_rows,
    sum(if(sale_date < arrival_date, total_cost, 0))::DOUBLE AS late_revenue,
    count(DISTINCT sale_date) FILTER (sale_date < arrival_date) AS days_reopened,
    min(delay) FILTER (covers) AS p95_delay_seconds,
    max(delay) AS max_delay_seconds
FROM ranked
GROUP BY arrival_date
