-- Customer dimension members per country, members without sales included.
WITH {warehouse}
SELECT country, COUNT(*) AS customers FROM dim_customer GROUP BY country ORDER BY customers DESC, country NULLS LAST
