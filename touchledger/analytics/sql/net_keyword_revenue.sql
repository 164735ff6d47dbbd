WITH amounts AS (
    SELECT domain, keyword, revenue FROM credited_sales
    UNION ALL
    SELECT s.domain, s.keyword, r.revenue
    FROM parsed_hits AS r
    ASOF JOIN credited_sales AS s ON r.ip = s.ip AND r.place > s.place
    WHERE r.revenue < 0
)
SELECT domain, keyword,
    round(sum(greatest(revenue, 0)), 2)::DOUBLE AS gross_revenue,
    count(*) FILTER (revenue < 0) AS refunds,
    round(sum(greatest(-revenue, 0)), 2)::DOUBLE AS refunded,
    round(sum(revenue), 2)::DOUBLE AS net_revenue
FROM amounts
GROUP BY ALL
