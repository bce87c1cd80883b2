SELECT
    transaction_id,
    count(*) AS row_count,
    count(DISTINCT sale) AS version_count,
    concat_ws(
        ',',
        if(count(DISTINCT txn_ts) > 1, 'txn_ts', NULL),
        if(count(DISTINCT customer_name) > 1, 'customer_name', NULL),
        if(count(DISTINCT product) > 1, 'product', NULL),
        if(count(DISTINCT total_items) > 1, 'total_items', NULL),
        if(count(DISTINCT total_cost) > 1, 'total_cost', NULL),
        if(count(DISTINCT payment_method) > 1, 'payment_method', NULL),
        if(count(DISTINCT city) > 1, 'city', NULL),
        if(count(DISTINCT store_type) > 1, 'store_type', NULL),
        if(count(DISTINCT discount_applied) > 1, 'discount_applied', NULL),
        if(count(DISTINCT customer_category) > 1, 'customer_category', NULL),
        if(count(DISTINCT season) > 1, 'season', NULL),
        if(count(DISTINCT promotion) > 1, 'promotion', NULL)
    ) AS differing_columns,
    (max(total_cost) - min(total_cost))::DECIMAL(18, 2) AS cost_spread
FROM pos_transactions AS sale
GROUP BY transaction_id
HAVING version_count > 1
