SELECT hit_seq, position::INTEGER AS position,
    coalesce(max(text) FILTER (field_no = 0), '') AS category,
    coalesce(max(text) FILTER (field_no = 1), '') AS product,
    try_cast(max(text) FILTER (field_no = 2 AND text SIMILAR TO '[+-]?[0-9]+') AS INTEGER)
        AS quantity,
    max(amount) FILTER (field_no = 3) AS amount
FROM item_fields
GROUP BY hit_seq, position
