SELECT lookback_days, domain, keyword, count(*) AS sales, round(sum(revenue), 2)::DOUBLE AS revenue
FROM (SELECT *, unnest([1, 7, 30]) AS lookback_days FROM credited_sales)
WHERE hit_date IS NOT NULL AND touch_date IS NOT NULL
    AND hit_time::HUGEINT - touch_time <= lookback_days * 86400
GROUP BY ALL
