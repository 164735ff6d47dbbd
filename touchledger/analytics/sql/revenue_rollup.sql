WITH levels AS (
    SELECT grouping(domain, keyword) AS missing, domain, keyword, count(*) AS sales,
        count(DISTINCT ip) AS buyers, sum(revenue) AS own
    FROM credited_sales
    GROUP BY ROLLUP (domain, keyword)
    HAVING sales > 0
)
SELECT CASE missing WHEN 0 THEN 'keyword' WHEN 1 THEN 'engine' ELSE 'total' END AS level,
    coalesce(domain, '') AS domain, coalesce(keyword, '') AS keyword, sales, buyers,
    round(own, 2)::DOUBLE AS revenue,
    own::DOUBLE / (sum(own) OVER (PARTITION BY missing, if(missing = 0, domain, '')))::DOUBLE
        AS share
FROM levels
