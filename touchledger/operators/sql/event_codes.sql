SELECT DISTINCT hit_seq, trim(code, (FROM white_space)) AS code
FROM (SELECT hit_seq, unnest(string_split(event_list, ',')) AS code FROM hits)
