WITH entries AS (
    SELECT rule_set, keyword_params, unnest(engine_hosts) AS entry,
        generate_subscripts(engine_hosts, 1) AS entry_no
    FROM rule_sets
), engines AS (
    SELECT rule_set, keyword_params, entry.host, arg_max(entry.domain, entry_no) AS domain
    FROM entries
    WHERE entry.domain IS NOT NULL
    GROUP BY ALL
), touches AS (
    SELECT rule_set, ip, place, e.domain,
        arg_min(k.keyword, list_position(keyword_params, param)) AS keyword
    FROM referrer_hosts
    JOIN engines AS e USING (host)
    JOIN keyword_candidates AS k USING (hit_seq)
    JOIN parsed_hits USING (hit_seq)
    WHERE list_contains(keyword_params, param)
    GROUP BY ALL
), sales AS (
    SELECT rule_set, ip, place, sum(amount) AS amount
    FROM rule_sets
    JOIN event_codes ON code = purchase_event AND code <> ''
    JOIN item_fields USING (hit_seq)
    JOIN parsed_hits USING (hit_seq)
    WHERE field_no = revenue_index
    GROUP BY ALL
), totals AS (
    SELECT s.rule_set, domain, keyword, round(sum(amount), 2)::DOUBLE AS revenue
    FROM sales AS s
    ASOF JOIN touches AS t ON s.rule_set = t.rule_set AND s.ip = t.ip AND s.place >= t.place
    WHERE amount > 0
    GROUP BY ALL
)
SELECT rule_set,
    row_number() OVER (PARTITION BY rule_set ORDER BY revenue DESC, domain, keyword) AS position,
    domain, keyword, revenue
FROM totals
