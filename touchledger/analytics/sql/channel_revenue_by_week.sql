SELECT date_trunc('week', hit_date)::DATE AS week_start, channel, count(*) AS sessions,
    count(DISTINCT ip) AS visitors, count(*) FILTER (hits = 1) AS bounces,
    count(*) FILTER (revenue > 0) AS buying_sessions, round(sum(revenue), 2)::DOUBLE AS revenue,
    round(sum(credited), 2)::DOUBLE AS search_credited_revenue
FROM sessions
GROUP BY ALL
