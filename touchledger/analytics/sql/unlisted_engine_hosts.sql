SELECT host, count(*) AS hits, count(keyword) AS keyword_hits, count(DISTINCT keyword) AS keywords,
    count(DISTINCT ip) FILTER (keyword IS NOT NULL) AS visitors,
    count(keyword) / count(*) AS keyword_share
FROM classify_search_engine
JOIN normalize_hits USING (hit_seq)
LEFT JOIN search_keywords USING (hit_seq)
WHERE host IS NOT NULL AND domain IS NULL AND host NOT IN (FROM own_hosts)
GROUP BY host
HAVING keyword_hits > 0
