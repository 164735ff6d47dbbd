WITH kept AS (
    SELECT * FROM parsed_hits WHERE hit_seq IN (SELECT hit_seq FROM first_copies)
), without_copies AS (
    SELECT t.domain, t.keyword, round(sum(s.revenue), 2) AS once
    FROM kept AS s
    ASOF JOIN (FROM kept WHERE keyword IS NOT NULL) AS t ON s.ip = t.ip AND s.place >= t.place
    WHERE s.revenue > 0
    GROUP BY ALL
), with_copies AS (
    SELECT domain, keyword, round(sum(revenue), 2) AS raw FROM credited_sales GROUP BY ALL
)
SELECT domain, keyword, coalesce(once, 0)::DOUBLE AS revenue,
    coalesce(raw, 0)::DOUBLE AS raw_revenue,
    (coalesce(raw, 0) - coalesce(once, 0))::DOUBLE AS inflation
FROM without_copies
FULL JOIN with_copies USING (domain, keyword)
