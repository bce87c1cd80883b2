WITH days AS (
    SELECT city, count(*) AS sales, sum(total_cost) AS revenue
    FROM pos_transactions
    GROUP BY city, txn_ts::DATE
),
cities AS (
    SELECT
        city,
        sum(sales)::BIGINT AS total_transactions,
        sum(revenue)::DOUBLE AS total_revenue,
        avg(revenue::DOUBLE / sales) * 100 AS cents
    FROM days
    GROUP BY city
)
SELECT
    * EXCLUDE (cents),
    round_even(if(abs(cents - floor(cents) - 0.5) <= 1e-7, floor(cents) + 0.5, cents), 0) / 100
        AS avg_transaction_value
FROM cities
ORDER BY total_transactions DESC, city
