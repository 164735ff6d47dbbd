WITH by_time AS (
    SELECT domain, keyword, round(sum(revenue), 2) AS t FROM credited_sales GROUP BY ALL
), by_arrival AS (
    SELECT domain, keyword, round(sum(revenue), 2) AS a FROM sales_credited_on_arrival GROUP BY ALL
)
SELECT domain, keyword, coalesce(t, 0)::DOUBLE AS time_revenue,
    coalesce(a, 0)::DOUBLE AS arrival_revenue, (coalesce(a, 0) - coalesce(t, 0))::DOUBLE AS gap
FROM by_time
FULL JOIN by_arrival USING (domain, keyword)
