WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY place)
        - row_number() OVER (PARTITION BY ip, domain, keyword ORDER BY place) AS run
    FROM touch_hits
    WHERE hit_date IS NOT NULL
)
SELECT ip, row_number() OVER periods AS period_no, domain, keyword, min(hit_time) AS valid_from,
    lead(min(hit_time)) OVER periods AS valid_to, count(*) AS touches
FROM runs
GROUP BY ip, domain, keyword, run
WINDOW periods AS (PARTITION BY ip ORDER BY min(place))
