, p AS (SELECT CAST(date AS DATE) AS d, * EXCLUDE (date) FROM inv_dedup),
l AS (
    SELECT CASE WHEN d BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' THEN 'b' WHEN d BETWEEN DATE '2026-01-01' AND DATE '2026-06-30' THEN 'c' END AS period, feature, v
    FROM (UNPIVOT (SELECT d, CAST(inventory_level AS DOUBLE) AS inventory_level, CAST(units_sold AS DOUBLE) AS units_sold,
                CAST(units_ordered AS DOUBLE) AS units_ordered, demand_forecast, price, competitor_pricing FROM p)
          ON inventory_level, units_sold, units_ordered, demand_forecast, price, competitor_pricing INTO NAME feature VALUE v)
),
lp AS (SELECT * FROM l WHERE period IS NOT NULL AND v IS NOT NULL),
rng AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM lp WHERE period = 'b' GROUP BY 1),
binned AS (
    SELECT lp.feature, period, CASE WHEN hi - lo <= 0 THEN 1 ELSE least(10, greatest(1, CAST(floor((v - lo) / ((hi - lo) / 10)) AS INTEGER) + 1)) END AS bin
    FROM lp JOIN rng USING (feature)
),
tot AS (SELECT feature, period, count(*) AS t FROM binned GROUP BY 1, 2),
cnt AS (SELECT feature, period, bin, count(*) AS n FROM binned GROUP BY 1, 2, 3),
grid AS (SELECT feature, unnest(range(1, 11)) AS bin FROM rng),
sh AS (
    SELECT g.feature, g.bin,
        greatest(0.0001, coalesce((SELECT n FROM cnt WHERE cnt.feature = g.feature AND cnt.period = 'b' AND cnt.bin = g.bin), 0) / (SELECT t FROM tot WHERE tot.feature = g.feature AND tot.period = 'b')) AS b,
        greatest(0.0001, coalesce((SELECT n FROM cnt WHERE cnt.feature = g.feature AND cnt.period = 'c' AND cnt.bin = g.bin), 0) / (SELECT t FROM tot WHERE tot.feature = g.feature AND tot.period = 'c')) AS c
    FROM grid g
),
psi AS (SELECT feature, sum((c - b) * ln(c / b)) AS psi FROM sh GROUP BY 1),
means AS (SELECT feature, avg(v) FILTER (WHERE period = 'b') AS baseline_mean, avg(v) FILTER (WHERE period = 'c') AS current_mean FROM lp GROUP BY 1)
SELECT psi.feature, psi, psi > 0.2 AS drifted, baseline_mean, current_mean, (SELECT count(*) FILTER (WHERE psi > 0.2) FROM psi) / 6.0 AS share_drifted
FROM psi JOIN means USING (feature)
