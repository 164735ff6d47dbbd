SELECT min(hit_seq) AS hit_seq, * EXCLUDE (hit_seq, received_at) FROM hits GROUP BY ALL
