WITH pauses AS (
    SELECT *, hit_time - lag(hit_time) OVER (PARTITION BY ip ORDER BY place) AS pause
    FROM parsed_hits
    WHERE hit_date IS NOT NULL
)
SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY ip ORDER BY place) AS session_no
FROM pauses
