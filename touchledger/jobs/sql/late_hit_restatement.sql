WITH on_time AS (
    SELECT * FROM parsed_hits JOIN hit_delays USING (hit_seq) WHERE coalesce(delay, 0) <= 3600
), stored AS (
    SELECT s.hit_seq, t.hit_seq AS touch_seq, t.domain, t.keyword
    FROM on_time AS s
    ASOF LEFT JOIN (FROM on_time WHERE keyword IS NOT NULL) AS t
        ON s.ip = t.ip AND s.place >= t.place
)
SELECT sale.hit_seq,
    CASE WHEN stored.hit_seq IS NULL THEN 'late_sale'
        WHEN stored.touch_seq IS NULL THEN 'newly_credited'
        ELSE 'recredited' END AS change_kind,
    stored.domain AS old_domain, stored.keyword AS old_keyword,
    sale.domain, sale.keyword, revenue::DOUBLE AS revenue
FROM credited_sales AS sale
LEFT JOIN stored ON sale.hit_seq = stored.hit_seq
WHERE sale.touch_seq IS DISTINCT FROM stored.touch_seq
