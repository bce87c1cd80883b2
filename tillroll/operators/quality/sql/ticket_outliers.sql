SELECT
    transaction_id,
    txn_ts,
    city,
    total_cost,
    quantile_disc(total_cost, 0.25) OVER peers AS lower_quartile,
    quantile_disc(total_cost, 0.75) OVER peers AS upper_quartile
FROM pos_transactions
WINDOW peers AS (PARTITION BY city, year(txn_ts))
QUALIFY greatest(total_cost - upper_quartile, lower_quartile - total_cost)
    > 3 * (upper_quartile - lower_quartile)
