SELECT
    store_type,
    isodow(txn_ts)::INTEGER AS day_of_week,
    hour(txn_ts)::INTEGER AS hour_of_day,
    count(*) AS total_transactions,
    sum(total_cost)::DOUBLE AS total_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY store_type) AS traffic_share
FROM pos_transactions
GROUP BY store_type, day_of_week, hour_of_day
