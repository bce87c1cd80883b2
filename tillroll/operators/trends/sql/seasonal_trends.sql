WITH sales AS (SELECT *, year(txn_ts)::INTEGER AS year FROM pos_transactions),
years AS (
    SELECT store_type, year, sum(total_cost)::DOUBLE / count(DISTINCT txn_ts::DATE) AS usual
    FROM sales
    GROUP BY ALL
)
SELECT
    store_type,
    year,
    season,
    count(*) AS total_transactions,
    sum(total_cost)::DOUBLE AS total_revenue,
    count(DISTINCT txn_ts::DATE) AS sale_days,
    total_revenue / sale_days AS daily_revenue,
    daily_revenue / nullif(usual, 0) AS seasonal_index
FROM sales
JOIN years USING (store_type, year)
GROUP BY store_type, year, season, usual
