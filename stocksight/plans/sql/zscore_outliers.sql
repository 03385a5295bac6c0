, v AS (SELECT date, store_id, product_id, CAST(units_sold AS DOUBLE) AS value FROM fact_inventory WHERE units_sold IS NOT NULL),
z AS (SELECT *, (value - avg(value) OVER ()) / stddev_pop(value) OVER () AS z FROM v),
o AS (SELECT * FROM z WHERE abs(z) > 3)
SELECT date, store_id, product_id, value, round(z, 3) AS zscore, (SELECT count(*) FROM o) AS outlier_count
FROM o ORDER BY z DESC, date, store_id, product_id LIMIT 20
