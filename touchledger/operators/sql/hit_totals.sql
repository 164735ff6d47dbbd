SELECT hit_seq,
    hit_seq IN (SELECT hit_seq FROM filter_purchases) AS is_purchase,
    coalesce(sum(amount) FILTER (hit_seq IN (SELECT hit_seq FROM filter_purchases)), 0) AS revenue
FROM hits
LEFT JOIN line_items USING (hit_seq)
GROUP BY hit_seq
