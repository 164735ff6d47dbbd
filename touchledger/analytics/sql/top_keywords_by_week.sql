WITH weeks AS (
    SELECT date_trunc('week', hit_date)::DATE AS week_start, domain, keyword,
        round(sum(revenue), 2)::DOUBLE AS revenue
    FROM credited_sales
    WHERE hit_date IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY week_start, domain ORDER BY revenue DESC, keyword)
            AS position
    FROM weeks
)
SELECT w.week_start, w.domain, w.keyword, w.position, w.revenue,
    p.position AS previous_position, coalesce(p.revenue, 0) AS previous_revenue
FROM ranked AS w
LEFT JOIN ranked AS p
    ON p.week_start = w.week_start - 7 AND p.domain = w.domain AND p.keyword = w.keyword
WHERE w.position <= 10
