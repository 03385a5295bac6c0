, v AS (SELECT CAST(units_sold AS DOUBLE) AS x FROM fact_inventory WHERE units_sold IS NOT NULL),
s AS (SELECT min(x) AS mn, max(x) AS mx, avg(x) AS mean, stddev_samp(x) AS sd, median(x) AS med, (max(x) - min(x)) / 20 AS w FROM v),
raw AS (SELECT x, s.mn, s.w, least(20, greatest(1, CAST(ceil((x - s.mn) / s.w) AS INTEGER))) AS i FROM v, s WHERE s.w > 0),
b AS (
    SELECT CASE WHEN i > 1 AND x <= mn + (i - 1) * w THEN i - 1 WHEN i < 20 AND x > mn + i * w THEN i + 1 ELSE i END AS bin, count(*) AS n
    FROM raw GROUP BY 1
    UNION ALL
    SELECT 1, count(*) FROM v, s WHERE s.w = 0 HAVING count(*) > 0
)
SELECT CAST(g.bin AS INTEGER) AS bin, round(s.mn + (g.bin - 1) * s.w, 2) AS lower,
    round(CASE WHEN s.w = 0 THEN s.mx ELSE s.mn + g.bin * s.w END, 2) AS upper, coalesce(b.n, 0) AS count,
    round(s.mean, 2) AS mean, round(s.med, 2) AS median, round(s.sd, 2) AS std, round(s.mn, 2) AS min, round(s.mx, 2) AS max
FROM s, (SELECT unnest(range(1, (SELECT CASE WHEN w = 0 THEN 2 ELSE 21 END FROM s))) AS bin) g LEFT JOIN b ON b.bin = g.bin
