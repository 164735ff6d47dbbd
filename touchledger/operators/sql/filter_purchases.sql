SELECT * FROM hits WHERE hit_seq IN (SELECT hit_seq FROM event_codes WHERE code = '1')
