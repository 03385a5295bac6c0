, h AS (
    SELECT c.id AS sku_id, CAST(i.date AS DATE) AS date, CAST(sum(units_sold) AS DOUBLE) AS qty
    FROM inv_dedup i JOIN sku_catalog c ON c.sku = i.product_id
    WHERE CAST(i.date AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2026-06-30' GROUP BY 1, 2 HAVING sum(units_sold) IS NOT NULL
),
last90 AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY date DESC) <= 90),
prm AS (
    SELECT sku_id, avg(qty) AS base, coalesce(regr_slope(qty, CAST(date - DATE '1970-01-01' AS DOUBLE)), 0) AS slope,
        coalesce(stddev_samp(qty), 0) AS sigma
    FROM last90 GROUP BY 1
),
p AS (
    SELECT sku_id, CAST(DATE '2026-07-02' + CAST(i AS INTEGER) AS DATE) AS date, i, base, sigma,
        CASE WHEN base = 0 THEN 0 ELSE slope * 365 / base END AS trend
    FROM prm, range(0, 90) t(i)
),
q AS (
    SELECT *, (base + base * trend * i / 365) * (1 + 0.15 * sin(2 * pi() * (isodow(date) - 1) / 7)) * (1 + 0.10 * sin(2 * pi() * month(date) / 12)) AS pr
    FROM p
)
SELECT sku_id, date, round(pr, 1) AS predicted, round(greatest(0, pr - 1.28 * sigma), 1) AS lower_80, round(pr + 1.28 * sigma, 1) AS upper_80,
    round(greatest(0, pr - 1.96 * sigma), 1) AS lower_95, round(pr + 1.96 * sigma, 1) AS upper_95, round(base * trend * i / 365, 1) AS trend_component
FROM q
