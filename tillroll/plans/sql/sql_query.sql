SELECT
    txn_ts::DATE AS metric_date,
    count(*) AS total_transactions,
    sum(total_cost)::DOUBLE AS total_revenue,
    count(*) FILTER (promotion <> 'None') AS promo_transactions,
    sum(if(promotion <> 'None', total_cost, 0))::DOUBLE AS promo_revenue,
    promo_transactions / total_transactions AS promo_share
FROM pos_transactions
GROUP BY metric_date
