WITH described AS (
    SELECT p.ip, p.keyword, s.revenue, nullif(trim(user_agent, (FROM white_space)), '') AS agent,
        count(p.hit_date) OVER (
            PARTITION BY p.ip ORDER BY if(p.hit_date IS NULL, NULL, p.hit_time)
            RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING
        ) AS minute_hits
    FROM parsed_hits AS p
    JOIN hits USING (hit_seq)
    LEFT JOIN credited_sales AS s USING (hit_seq)
)
SELECT ip, count(*) AS hits, count(DISTINCT agent) AS agents, max(minute_hits) AS peak_minute_hits,
    count(keyword) AS touches, round(coalesce(sum(revenue), 0), 2)::DOUBLE AS credited_revenue
FROM described
GROUP BY ip
HAVING agents >= 5 OR peak_minute_hits >= 15
