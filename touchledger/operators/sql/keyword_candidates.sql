-- The first value of each parameter name, where it is not blank.
WITH firsts AS (
    SELECT hit_seq, name AS param,
        lower(trim(arg_min(value, position), (FROM white_space))) AS keyword
    FROM referrer_query_params
    GROUP BY hit_seq, name
)
SELECT * FROM firsts WHERE keyword <> ''
