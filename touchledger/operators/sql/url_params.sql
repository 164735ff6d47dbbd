-- The decoded parameters of every URL in the log.
WITH pieces AS (
    SELECT url,
        unnest(string_split(query, '&')) AS piece,
        generate_subscripts(string_split(query, '&'), 1) AS piece_no
    FROM url_parts
), encoded AS (
    SELECT url,
        (row_number() OVER (PARTITION BY url ORDER BY piece_no) - 1)::INTEGER AS position,
        split_part(piece, '=', 1) AS name,
        substr(piece, strpos(piece, '=') + 1) AS value
    FROM pieces
    WHERE strpos(piece, '=') BETWEEN 1 AND length(piece) - 1
), characters AS (
    -- One token per character: the longest possible start of a UTF-8 sequence, or plain text.
    SELECT url, position,
        regexp_extract_all(replace(COLUMNS('name|value'), '+', ' '),
            '(?is)(?:%F0%[9AB][[:xdigit:]]|%F[1-3]%[89AB][[:xdigit:]]|%F4%8[[:xdigit:]])'
            || '(?:%[89AB][[:xdigit:]]){0,2}'
            || '|(?:%E0%[AB]|%ED%[89]|%E[1-9A-CEF]%[89AB])[[:xdigit:]](?:%[89AB][[:xdigit:]])?'
            || '|%(?:C[2-9A-F]|D[[:xdigit:]])%[89AB][[:xdigit:]]|%[[:xdigit:]]{2}|%|[^%]+')
    FROM encoded
)
SELECT url, position,
    coalesce(array_to_string(list_transform(COLUMNS('name|value'),
        lambda token: coalesce(try(url_decode(token)), chr(65533))), ''), '')
FROM characters
