WITH steps AS (
    SELECT *,
        domain IS DISTINCT FROM lag(domain) OVER (PARTITION BY ip, journey_no ORDER BY place)
            AS is_stop
    FROM journey_touches
), paths AS (
    SELECT string_agg(domain, ' > ' ORDER BY place) FILTER (is_stop) AS path,
        count(*) FILTER (is_stop) AS stops, sum(revenue) AS worth
    FROM steps
    GROUP BY ip, journey_no
)
SELECT path, stops, count(*) AS journeys, count(*) FILTER (worth > 0) AS converted,
    round(sum(worth), 2)::DOUBLE AS revenue
FROM paths
GROUP BY ALL
