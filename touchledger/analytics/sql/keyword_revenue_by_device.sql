WITH device_hits AS (
    SELECT p.*, trim(coalesce(user_agent, ''), (FROM white_space)) AS agent
    FROM parsed_hits AS p
    JOIN hits USING (hit_seq)
    WHERE p.ip <> ''
), totals AS (
    SELECT t.domain, t.keyword, count(DISTINCT (s.ip, s.agent)) AS devices, count(*) AS sales,
        round(sum(s.revenue), 2)::DOUBLE AS revenue
    FROM device_hits AS s
    ASOF JOIN (FROM device_hits WHERE keyword IS NOT NULL) AS t
        ON s.ip = t.ip AND s.agent = t.agent AND s.place >= t.place
    WHERE s.revenue > 0
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY revenue DESC, domain, keyword) AS position, * FROM totals
