SELECT *, count(*) AS copies FROM pos_transactions GROUP BY ALL
