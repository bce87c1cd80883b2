SELECT
    column_name,
    spelling,
    first(spelling) OVER (
        PARTITION BY
            column_name, regexp_replace(trim(lower(nfc_normalize(spelling)), ' '), ' +', ' ', 'g')
        ORDER BY count(*) DESC, spelling
    ) AS usual_spelling,
    count(*) AS total_transactions,
    sum(total_cost)::DOUBLE AS total_revenue
FROM pos_transactions
UNPIVOT (
    spelling FOR column_name
    IN (payment_method, city, store_type, customer_category, season, promotion)
)
GROUP BY column_name, spelling
QUALIFY spelling <> usual_spelling
