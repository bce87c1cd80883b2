SELECT
    payment_method,
    round_even(sum(total_cost)::DOUBLE / count(*) * 100, 0) / 100 AS avg_transaction_value
FROM pos_transactions
GROUP BY ALL
ORDER BY avg_transaction_value DESC, payment_method
