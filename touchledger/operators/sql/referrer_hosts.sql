SELECT hit_seq, host
FROM hits
LEFT JOIN url_parts ON url = referrer
