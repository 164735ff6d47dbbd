SELECT DISTINCT host FROM hits JOIN url_parts ON url = page_url WHERE host IS NOT NULL
