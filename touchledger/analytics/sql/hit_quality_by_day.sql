SELECT received_date, count(*) AS hits,
    count(*) FILTER (hit_date IS NULL) AS undated_hits,
    count(*) FILTER (ip = '') AS blank_ip_hits,
    count(*) FILTER (delay > 3600) AS late_hits,
    count(*) FILTER (delay < 0) AS future_hits,
    count(*) FILTER (hit_seq NOT IN (SELECT hit_seq FROM first_copies)) AS repeated_hits,
    count(*) FILTER (is_purchase AND revenue = 0) AS zero_purchases,
    count(*) FILTER (
        is_purchase AND hit_seq IN (SELECT hit_seq FROM line_items WHERE amount IS NULL)
    ) AS bad_amount_purchases
FROM parsed_hits
JOIN hit_delays USING (hit_seq)
GROUP BY received_date
