WITH numbered AS (
    SELECT hit_seq, row_number() OVER (PARTITION BY ip ORDER BY place) AS hit_no FROM parsed_hits
), waits AS (
    SELECT domain, hit_time - touch_time AS seconds, sale.hit_no - touch.hit_no AS distance
    FROM credited_sales
    JOIN numbered AS sale USING (hit_seq)
    JOIN numbered AS touch ON touch.hit_seq = touch_seq
    WHERE hit_date IS NOT NULL AND touch_date IS NOT NULL
)
SELECT domain, count(*) AS sales,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(count(*) * 9 + 9) // 10] AS p90_seconds,
    max(seconds) AS max_seconds, sum(distance)::DOUBLE / count(*) AS mean_hits
FROM waits
GROUP BY domain
