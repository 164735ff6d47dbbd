SELECT domain, keyword, round(sum(revenue), 2)::DOUBLE AS revenue
FROM credited_sales
GROUP BY domain, keyword
