WITH days AS (
    SELECT hit_date AS sale_date, domain, keyword, count(*) AS sales, sum(revenue) AS own
    FROM credited_sales
    WHERE hit_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.sale_date, domain, keyword, d.sales, round(d.own, 2)::DOUBLE AS revenue,
    round(sum(e.own) FILTER (d.sale_date - e.sale_date < 7), 2)::DOUBLE AS revenue_7d,
    round(sum(e.own), 2)::DOUBLE AS revenue_to_date
FROM days AS d
JOIN days AS e USING (domain, keyword)
WHERE e.sale_date <= d.sale_date
GROUP BY ALL
