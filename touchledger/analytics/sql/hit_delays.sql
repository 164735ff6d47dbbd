-- Seconds from each hit to its receipt; null unless the hit is dated.
SELECT hit_seq, received_at::DATE AS received_date,
    CASE WHEN hit_date IS NOT NULL THEN epoch(received_at) - hit_time END AS delay
FROM hits
JOIN normalize_hits USING (hit_seq)
