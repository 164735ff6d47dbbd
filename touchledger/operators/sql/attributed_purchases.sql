SELECT hit_seq, ip, hit_time, touch_seq, domain, keyword, revenue::DOUBLE AS revenue
FROM credited_sales
