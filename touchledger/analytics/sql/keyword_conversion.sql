SELECT domain, keyword, count(*) AS touches, count(DISTINCT ip) AS visitors,
    count(*) FILTER (sales > 0) AS converting_touches, sum(sales)::BIGINT AS sales,
    round(sum(revenue), 2)::DOUBLE AS revenue, converting_touches / touches AS conversion_rate,
    sum(revenue)::DOUBLE / touches AS revenue_per_touch
FROM touch_outcomes
GROUP BY domain, keyword
