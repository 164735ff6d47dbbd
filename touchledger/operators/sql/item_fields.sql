-- Every field of every item that is not blank, as text and, where it is one, as an amount.
WITH items AS (
    SELECT hit_seq,
        unnest(string_split(product_list, ',')) AS item,
        generate_subscripts(string_split(product_list, ','), 1) - 1 AS position
    FROM hits
), fields AS (
    SELECT hit_seq, position,
        unnest(string_split(item, ';')) AS field,
        generate_subscripts(string_split(item, ';'), 1) - 1 AS field_no
    FROM items
    WHERE trim(item, (FROM white_space)) <> ''
), stripped AS (
    SELECT hit_seq, position, field_no, trim(field, (FROM white_space)) AS text FROM fields
)
SELECT *,
    CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN try_cast(text AS DECIMAL(18, 6)) END AS amount
FROM stripped
