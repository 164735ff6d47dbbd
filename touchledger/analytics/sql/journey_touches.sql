SELECT *,
    1 + count(*) FILTER (sales > 0) OVER (
        PARTITION BY ip ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS journey_no
FROM touch_outcomes
