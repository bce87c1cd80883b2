SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY choice))::INTEGER AS sort_position
FROM (
    SELECT 'city' AS dimension, city AS choice FROM pos_transactions
    UNION
    SELECT 'payment_method', payment_method FROM pos_transactions
)
