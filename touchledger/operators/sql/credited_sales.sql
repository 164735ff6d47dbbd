SELECT s.hit_seq, s.ip, s.hit_time, s.hit_date, s.place, s.revenue, t.domain, t.keyword,
    t.hit_seq AS touch_seq, t.hit_time AS touch_time, t.hit_date AS touch_date
FROM parsed_hits AS s
ASOF JOIN touch_hits AS t ON s.ip = t.ip AND s.place >= t.place
WHERE s.revenue > 0
