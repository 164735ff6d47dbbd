WITH entries AS (
    SELECT p.ip, place, e.domain, keyword, coalesce(page, '') AS page
    FROM parsed_hits AS p
    JOIN classify_search_engine AS e USING (hit_seq)
    JOIN hits USING (hit_seq)
    LEFT JOIN url_parts ON url = page_url
    WHERE e.domain IS NOT NULL
), credits AS (
    SELECT s.hit_seq, e.domain, e.keyword, e.page, s.revenue
    FROM parsed_hits AS s
    ASOF JOIN entries AS e ON s.ip = e.ip AND s.place >= e.place
    WHERE s.revenue > 0
), heirs AS (
    SELECT c.hit_seq, c.domain, coalesce(t.keyword, '') AS keyword, c.revenue
    FROM credits AS c
    LEFT JOIN entries AS t ON t.domain = c.domain AND t.keyword IS NOT NULL
    WHERE c.keyword IS NULL
    QUALIFY rank() OVER (PARTITION BY c.hit_seq ORDER BY t.page = c.page DESC) = 1
), shares AS (
    SELECT domain, keyword, revenue AS known, 0::DOUBLE AS estimated
    FROM credits
    WHERE keyword IS NOT NULL
    UNION ALL
    SELECT domain, keyword, 0, revenue::DOUBLE / count(*) OVER (PARTITION BY hit_seq) FROM heirs
)
SELECT domain, keyword, sum(known)::DOUBLE AS known_revenue, fsum(estimated) AS estimated_revenue
FROM shares
GROUP BY ALL
