-- Each day's sales, and the part of them that had a promotion.
WITH all_sales AS (
    SELECT
        to_date(txn_ts) AS metric_date,
        count(*) AS total_transactions,
        double(sum(total_cost)) AS total_revenue
    FROM pos_transactions
    GROUP BY metric_date
),
promoted AS (
    SELECT
        metric_date,
        sum(total_transactions) AS promo_transactions,
        double(sum(CAST(total_revenue AS decimal(38, 2)))) AS promo_revenue
    FROM promo_effectiveness
    GROUP BY metric_date
)
SELECT
    metric_date,
    total_transactions,
    total_revenue,
    coalesce(promo_transactions, 0) AS promo_transactions,
    coalesce(promo_revenue, 0) AS promo_revenue,
    coalesce(promo_transactions, 0) / total_transactions AS promo_share
FROM all_sales
LEFT JOIN promoted USING (metric_date);
