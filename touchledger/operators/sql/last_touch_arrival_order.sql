SELECT h.hit_seq, h.ip, t.hit_seq AS touch_seq, t.domain, t.keyword
FROM parsed_hits AS h
ASOF LEFT JOIN touch_hits AS t ON h.ip = t.ip AND h.hit_seq >= t.hit_seq
