SELECT * REPLACE (amount::DOUBLE AS amount) FROM line_items
