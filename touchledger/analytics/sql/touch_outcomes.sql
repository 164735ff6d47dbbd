SELECT t.hit_seq, t.ip, t.hit_time, t.hit_date, t.place, t.domain, t.keyword,
    count(s.hit_seq) AS sales, coalesce(sum(s.revenue), 0) AS revenue
FROM touch_hits AS t
LEFT JOIN credited_sales AS s ON s.touch_seq = t.hit_seq
GROUP BY ALL
