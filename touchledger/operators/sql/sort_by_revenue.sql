SELECT * FROM revenue_by_keyword ORDER BY revenue DESC, domain, keyword
