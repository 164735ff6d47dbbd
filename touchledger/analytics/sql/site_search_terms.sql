WITH candidates AS (
    SELECT url, lower(trim(arg_min(value, position), (FROM white_space))) AS term,
        list_position(['q', 'p', 'query', 'qs', 'text', 'searchTerm', 'keyword', 'k'], name) AS priority
    FROM url_params
    GROUP BY url, name
), url_terms AS (
    SELECT url, arg_min(term, priority) AS term FROM candidates WHERE term <> '' GROUP BY url
), visits AS (
    SELECT term, revenue, lead(place) OVER visit IS NULL AS is_last,
        last_value(term IGNORE NULLS) OVER visit AS latest_term
    FROM session_hits AS s
    JOIN hits USING (hit_seq)
    LEFT JOIN url_terms ON url = page_url
    WINDOW visit AS (PARTITION BY s.ip, session_no ORDER BY place)
)
SELECT latest_term AS term, count(visits.term) AS searches,
    count(visits.term) FILTER (is_last) AS exits, count(*) FILTER (revenue > 0) AS sales,
    round(sum(greatest(revenue, 0)), 2)::DOUBLE AS revenue,
    (SELECT count(*) FROM search_touches WHERE keyword = latest_term) AS engine_touches
FROM visits
WHERE latest_term IS NOT NULL
GROUP BY latest_term
