WITH steps AS (
    SELECT *, lag({'at': hit_time, 'engine': domain, 'text': keyword})
        OVER (PARTITION BY ip ORDER BY place) AS earlier
    FROM touch_outcomes
    WHERE hit_date IS NOT NULL AND ip <> ''
)
SELECT earlier.text AS from_keyword, keyword AS to_keyword, count(*) AS refinements,
    count(DISTINCT ip) AS visitors, count(*) FILTER (earlier.engine <> domain) AS engine_switches,
    round(sum(revenue), 2)::DOUBLE AS revenue
FROM steps
WHERE hit_time - earlier.at <= 1800 AND earlier.text <> keyword
GROUP BY ALL
