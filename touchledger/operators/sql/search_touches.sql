SELECT hit_seq, ip, hit_time, domain, keyword
FROM normalize_hits
JOIN classify_search_engine USING (hit_seq)
JOIN search_keywords USING (hit_seq)
WHERE domain IS NOT NULL
