SELECT 'time' AS ordering, (SELECT count(*) FROM hits) AS hits_read,
    count(*) AS sales_credited, count(DISTINCT (domain, keyword)) AS pairs_credited
FROM credited_sales
UNION ALL
SELECT 'arrival', (SELECT count(*) FROM hits), count(*), count(DISTINCT (domain, keyword))
FROM sales_credited_on_arrival
