SELECT DISTINCT city
FROM pos_transactions
ORDER BY city
