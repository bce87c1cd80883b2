SELECT
    city,
    count(*) FILTER (is_current) AS current_transactions,
    count(*) FILTER (NOT is_current) AS prior_transactions,
    sum(if(is_current, total_cost, 0))::DOUBLE AS current_revenue,
    sum(if(is_current, 0, total_cost))::DOUBLE AS prior_revenue,
    (nullif(current_transactions, 0) - prior_transactions) * avg(total_cost) FILTER (NOT is_current)
        AS traffic_effect,
    (avg(total_cost) FILTER (is_current) - avg(total_cost) FILTER (NOT is_current))
        * current_transactions AS ticket_effect
FROM (SELECT *, year(txn_ts) = 2025 AS is_current FROM pos_transactions)
WHERE year(txn_ts) IN (2024, 2025) AND strftime(txn_ts, '%m-%d') <= '07-20'
GROUP BY city
