SELECT hit_seq, host, domain
FROM referrer_hosts
LEFT JOIN search_engines USING (host)
