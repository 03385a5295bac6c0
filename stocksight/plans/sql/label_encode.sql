SELECT d.order_date_only, d.category_name, d.order_region, CAST(c.code AS INTEGER) AS category_code, CAST(r.code AS INTEGER) AS region_code
FROM demand d
LEFT JOIN (SELECT v, row_number() OVER (ORDER BY v COLLATE "C") - 1 AS code FROM (SELECT DISTINCT category_name AS v FROM demand)) c ON c.v = d.category_name
LEFT JOIN (SELECT v, row_number() OVER (ORDER BY v COLLATE "C") - 1 AS code FROM (SELECT DISTINCT order_region AS v FROM demand)) r ON r.v = d.order_region
