WITH starts AS (
    SELECT
        customer_name,
        customer_category,
        txn_ts AS valid_from,
        row_number() OVER history AS place,
        count(*) OVER (PARTITION BY customer_name) AS sales
    FROM pos_transactions
    WINDOW history AS (
        PARTITION BY customer_name ORDER BY txn_ts, transaction_id, customer_category
    )
    QUALIFY customer_category IS DISTINCT FROM lag(customer_category) OVER history
)
SELECT
    customer_name,
    (row_number() OVER periods)::INTEGER AS period_no,
    customer_category,
    valid_from,
    lead(valid_from) OVER periods AS valid_to,
    coalesce(lead(place) OVER periods, sales + 1) - place AS total_transactions
FROM starts
WINDOW periods AS (PARTITION BY customer_name ORDER BY place)
