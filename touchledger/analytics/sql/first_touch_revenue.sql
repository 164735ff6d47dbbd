SELECT t.domain, t.keyword, count(DISTINCT ip) AS buyers, count(*) AS sales,
    round(sum(s.revenue), 2)::DOUBLE AS revenue
FROM credited_sales AS s
JOIN (FROM touch_hits QUALIFY place = min(place) OVER (PARTITION BY ip)) AS t USING (ip)
GROUP BY ALL
