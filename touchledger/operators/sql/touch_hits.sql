SELECT * FROM parsed_hits WHERE keyword IS NOT NULL
