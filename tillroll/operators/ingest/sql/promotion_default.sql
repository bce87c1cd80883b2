SELECT row_id, coalesce(promotion, '') AS promotion FROM staged_rows
