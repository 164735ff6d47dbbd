WITH spans AS (
    SELECT ip, arg_min(hit_seq, place) AS hit_seq, min(hit_time) AS start_time,
        max(hit_time) AS end_time, count(*) AS hits, sum(greatest(revenue, 0)) AS revenue,
        sum(if(hit_seq IN (SELECT hit_seq FROM credited_sales), revenue, 0)) AS credited
    FROM session_hits
    GROUP BY ip, session_no
)
SELECT spans.*, entry.hit_date, entry.domain, entry.keyword,
    CASE WHEN entry.keyword IS NOT NULL THEN 'search'
        WHEN source.domain IS NOT NULL THEN 'search_no_keyword'
        WHEN source.host IS NULL THEN 'direct'
        WHEN source.host IN (FROM own_hosts) THEN 'internal'
        ELSE 'referral' END AS channel
FROM spans
JOIN parsed_hits AS entry USING (hit_seq)
JOIN classify_search_engine AS source USING (hit_seq)
