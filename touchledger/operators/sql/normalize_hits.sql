WITH stripped AS (
    SELECT hit_seq,
        trim(coalesce(COLUMNS('^(ip|referrer|event_list|product_list|hit_time_gmt)$'), ''),
            (FROM white_space))
    FROM hits
)
SELECT hit_seq, ip, referrer, event_list, product_list,
    CASE WHEN regexp_full_match(hit_time_gmt, '[+-]?[0-9]+')
        THEN try_cast(hit_time_gmt AS BIGINT) END AS hit_time,
    CASE WHEN hit_time >= 0 AND hit_time < epoch(DATE '2100-01-01')
        THEN DATE '1970-01-01' + (hit_time // 86400)::INTEGER END AS hit_date
FROM stripped
