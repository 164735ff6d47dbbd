WITH dated AS (
    SELECT * FROM parsed_hits WHERE hit_date IS NOT NULL AND ip <> ''
), firsts AS (
    SELECT ip, place, domain, date_trunc('week', hit_date)::DATE AS cohort_week
    FROM dated
    WHERE keyword IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY ip)
), members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, domain) AS cohort_visitors FROM firsts
)
SELECT cohort_week, m.domain, ((hit_date - cohort_week) // 7)::INTEGER AS week_no, cohort_visitors,
    count(DISTINCT m.ip) AS active_visitors, count(DISTINCT m.ip) FILTER (revenue > 0) AS buyers,
    round(sum(greatest(revenue, 0)), 2)::DOUBLE AS revenue
FROM members AS m
JOIN dated AS h ON h.ip = m.ip AND h.place >= m.place
GROUP BY ALL
