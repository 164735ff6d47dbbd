SELECT hit_seq, position, name, value
FROM hits
JOIN url_params ON url = referrer
