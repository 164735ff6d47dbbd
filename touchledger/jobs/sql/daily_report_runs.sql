WITH seen AS (
    SELECT p.*, received_at,
        (SELECT (max(received_at) - INTERVAL 6 HOUR)::DATE FROM hits) + unnest([-1, 0, 1])
            AS run_date
    FROM parsed_hits AS p
    JOIN hits USING (hit_seq)
), runs AS (
    SELECT * FROM seen WHERE received_at < run_date + INTERVAL 6 HOUR
), totals AS (
    SELECT s.run_date, t.domain, t.keyword, round(sum(s.revenue), 2)::DOUBLE AS revenue
    FROM runs AS s
    ASOF JOIN (FROM runs WHERE keyword IS NOT NULL) AS t
        ON s.run_date = t.run_date AND s.ip = t.ip AND s.place >= t.place
    WHERE s.revenue > 0
    GROUP BY ALL
)
SELECT run_date,
    row_number() OVER (PARTITION BY run_date ORDER BY revenue DESC, domain, keyword) AS position,
    domain, keyword, revenue
FROM totals
