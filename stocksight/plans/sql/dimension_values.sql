SELECT DISTINCT category_name AS value FROM demand WHERE category_name IS NOT NULL ORDER BY value
