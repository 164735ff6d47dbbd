SELECT DISTINCT hit_seq, product
FROM line_items
JOIN hit_totals USING (hit_seq)
WHERE revenue > 0 AND amount > 0 AND product <> ''
