-- Every hit with its own touch and revenue, and its place in time order over the whole log.
SELECT hit_seq, n.ip, n.hit_time, hit_date, domain, keyword, is_purchase, revenue,
    row_number() OVER (ORDER BY n.hit_time NULLS FIRST, hit_seq) AS place
FROM normalize_hits AS n
JOIN hit_totals USING (hit_seq)
LEFT JOIN search_touches USING (hit_seq)
