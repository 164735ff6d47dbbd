SELECT coalesce(page, '') AS landing_page, domain, count(*) AS touches,
    count(DISTINCT keyword) AS keywords, sum(sales)::BIGINT AS sales,
    round(sum(revenue), 2)::DOUBLE AS revenue
FROM touch_outcomes
JOIN hits USING (hit_seq)
LEFT JOIN url_parts ON url = page_url
GROUP BY ALL
