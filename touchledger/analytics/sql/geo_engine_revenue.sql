WITH placed AS (
    SELECT upper(trim(coalesce(geo_country, ''), (FROM white_space))) AS country,
        upper(trim(coalesce(geo_region, ''), (FROM white_space))) AS region,
        domain, keyword, revenue
    FROM credited_sales
    JOIN hits USING (hit_seq)
), keywords AS (
    SELECT country, region, domain, keyword, count(*) AS sales, sum(revenue) AS own
    FROM placed
    GROUP BY ALL
)
SELECT country, region, domain, sum(sales)::BIGINT AS sales, round(sum(own), 2)::DOUBLE AS revenue,
    sum(own)::DOUBLE / (sum(sum(own)) OVER (PARTITION BY country, region))::DOUBLE AS share,
    first(keyword ORDER BY own DESC, keyword) AS top_keyword
FROM keywords
GROUP BY country, region, domain
