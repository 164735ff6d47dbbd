SELECT domain, keyword, category, product, count(DISTINCT hit_seq) AS sales,
    coalesce(sum(quantity), 0)::BIGINT AS units, sum(amount)::DOUBLE AS revenue
FROM credited_sales
JOIN line_items USING (hit_seq)
WHERE amount IS NOT NULL
GROUP BY ALL
