SELECT domain AS "Search Engine Domain", keyword AS "Search Keyword",
    round(sum(revenue), 2)::VARCHAR AS "Revenue"
FROM credited_sales
GROUP BY domain, keyword
