SELECT DISTINCT payment_method
FROM pos_transactions
ORDER BY payment_method
