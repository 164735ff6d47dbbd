-- The host, page and query of every URL in the log. IPv6 addresses are known by shape only.
WITH urls AS (
    SELECT url,
        trim(url, (FROM white_space)) AS stripped,
        regexp_replace(trim(url, (FROM white_space)), '[\t\r\n]', '', 'g') AS tidy
    FROM (SELECT referrer AS url FROM hits UNION SELECT page_url FROM hits)
), authorities AS (
    SELECT *,
        regexp_extract(tidy, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) AS authority,
        string_split(authority, '@')[-1] AS address
    FROM urls
)
SELECT url,
    nullif(lower(CASE WHEN regexp_matches(authority, '[\[\]]')
        THEN regexp_extract(
            authority, '^(?:[^\[\]]*@)?\[([[:xdigit:]]*:[[:xdigit:]:.]+)\](?::[^\[\]@]*)?$', 1)
        ELSE split_part(address, ':', 1) END), '') AS host,
    regexp_extract(stripped, '^[^?#]*') AS page,
    regexp_extract(split_part(tidy, '#', 1), '(?s)\?(.*)', 1) AS query
FROM authorities
