SELECT row_id, (discount_applied IS NOT DISTINCT FROM 'True')::INTEGER AS discount_applied
FROM staged_rows
