SELECT
    date_trunc('month', txn_ts)::DATE AS sale_month,
    city,
    count(*) AS total_transactions,
    count(*) FILTER (total_cost < 0) AS refund_count,
    sum(if(total_cost > 0, total_cost, 0))::DOUBLE AS gross_revenue,
    sum(if(total_cost < 0, -total_cost, 0))::DOUBLE AS refunded_amount,
    sum(total_cost)::DOUBLE AS net_revenue,
    refunded_amount / nullif(gross_revenue, 0) AS refund_rate
FROM pos_transactions
GROUP BY sale_month, city
