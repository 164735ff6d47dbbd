SELECT ip, start_time, end_time, hits, revenue::DOUBLE AS revenue, channel, domain, keyword
FROM sessions
