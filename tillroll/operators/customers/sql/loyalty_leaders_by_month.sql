WITH scores AS (
    SELECT
        as_of,
        customer_name,
        count(*) AS total_transactions,
        (as_of - max(txn_ts)::DATE)::INTEGER AS days_since_last_purchase,
        round_even(total_transactions / (1 + days_since_last_purchase) * 100, 0) / 100
            AS loyalty_score
    FROM (SELECT DISTINCT last_day(txn_ts) AS as_of FROM pos_transactions)
    JOIN pos_transactions ON txn_ts::DATE <= as_of
    GROUP BY as_of, customer_name
)
SELECT
    as_of,
    customer_name,
    (row_number() OVER (PARTITION BY as_of ORDER BY loyalty_score DESC, customer_name))::INTEGER
        AS loyalty_rank,
    * EXCLUDE (as_of, customer_name)
FROM scores
QUALIFY loyalty_rank <= 20
