SELECT
    payment_method,
    count(*) AS total_transactions,
    sum(total_cost)::DOUBLE AS total_revenue,
    round_even(sum(total_items) / count(*) * 100, 0) / 100 AS avg_basket_size
FROM pos_transactions
GROUP BY ALL
