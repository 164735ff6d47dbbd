SELECT hit_seq, hit_time_gmt, hit_time
FROM hits
JOIN normalize_hits USING (hit_seq)
