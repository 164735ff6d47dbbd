SELECT hit_seq, hit_time, date_time, user_agent, p.ip, event_list, geo_city, geo_region,
    geo_country, pagename, page_url, product_list, referrer, domain, keyword,
    revenue::DOUBLE AS revenue
FROM hits
JOIN parsed_hits AS p USING (hit_seq)
