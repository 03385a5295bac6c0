, m AS (
    SELECT sku_id, avg(CAST(predicted AS DOUBLE)) AS m FROM demand_forecasts
    WHERE CAST(created_at AS DATE) = (SELECT max(CAST(created_at AS DATE)) FROM demand_forecasts) GROUP BY 1
)
SELECT sku_id, CAST(DATE '2026-07-02' + CAST(h AS INTEGER) AS DATE) AS date, greatest(0, m * (1 + 0.01 * h)) AS predicted,
    greatest(0, 0.88 * greatest(0, m * (1 + 0.01 * h))) AS lower, 1.12 * greatest(0, m * (1 + 0.01 * h)) AS upper
FROM m, range(0, 30) t(h)
