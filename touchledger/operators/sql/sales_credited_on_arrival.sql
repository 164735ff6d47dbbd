SELECT t.*, revenue
FROM last_touch_arrival_order AS t
JOIN hit_totals USING (hit_seq)
WHERE revenue > 0 AND touch_seq IS NOT NULL
