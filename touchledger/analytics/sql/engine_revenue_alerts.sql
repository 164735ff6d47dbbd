WITH calendar AS (
    SELECT domain, unnest((SELECT list(DISTINCT hit_date) FROM parsed_hits)) AS hit_date
    FROM (SELECT DISTINCT domain FROM credited_sales)
), days AS (
    SELECT domain, hit_date AS sale_date, coalesce(sum(revenue), 0) AS own
    FROM calendar
    LEFT JOIN credited_sales USING (domain, hit_date)
    GROUP BY ALL
), histories AS (
    SELECT domain, d.sale_date, d.own, list(e.own ORDER BY e.own) AS history,
        (history[(count(*) + 1) // 2] + history[count(*) // 2 + 1]) * 0.5 AS middle
    FROM days AS d
    JOIN days AS e USING (domain)
    WHERE d.sale_date - e.sale_date BETWEEN 1 AND 28
    GROUP BY domain, d.sale_date, d.own
    HAVING count(*) >= 21
)
SELECT domain, sale_date, own::DOUBLE AS revenue, middle::DOUBLE AS usual,
    CASE WHEN own > middle * 3 THEN 'high' WHEN own * 3 < middle THEN 'low' ELSE 'none' END AS alert
FROM histories
