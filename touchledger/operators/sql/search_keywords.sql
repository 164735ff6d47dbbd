WITH ranked AS (
    SELECT *,
        list_position(['q', 'p', 'query', 'qs', 'text', 'searchTerm', 'keyword'], param) AS priority
    FROM keyword_candidates
)
SELECT hit_seq, arg_min(param, priority) AS param, arg_min(keyword, priority) AS keyword
FROM ranked
WHERE priority IS NOT NULL
GROUP BY hit_seq
