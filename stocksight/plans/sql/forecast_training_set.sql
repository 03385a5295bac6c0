,
promos AS (
    SELECT DISTINCT record_id, sku_id, start_date, coalesce(end_date, DATE '9999-01-01') AS end_date, coalesce(value, 0) AS value
    FROM external_records WHERE kind = 'promotion'
),
holidays AS (SELECT DISTINCT start_date FROM external_records WHERE kind = 'holiday'),
daily AS (
    SELECT c.id AS sku_id, CAST(i.date AS DATE) AS date, any_value(c.category) AS category, CAST(sum(i.units_sold) AS BIGINT) AS units_sold
    FROM inv_dedup i JOIN sku_catalog c ON c.sku = i.product_id
    WHERE i.units_sold IS NOT NULL AND CAST(i.date AS DATE) BETWEEN DATE '2026-07-01' - 730 AND DATE '2026-07-01' GROUP BY 1, 2
),
means AS (
    SELECT *, avg(units_sold) OVER (PARTITION BY sku_id ORDER BY date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS sales_7d_avg,
        avg(units_sold) OVER (PARTITION BY sku_id ORDER BY date RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS sales_14d_avg,
        avg(units_sold) OVER (PARTITION BY sku_id ORDER BY date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS sales_30d_avg,
        avg(units_sold) OVER (PARTITION BY sku_id ORDER BY date RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS sales_90d_avg,
        min(date) OVER () AS first_day, max(date) OVER () AS last_day
    FROM daily
)
SELECT m.sku_id, m.date, m.category, CAST(m.date - first_day AS INT) AS time_idx, units_sold, sales_7d_avg, sales_14d_avg, sales_30d_avg, sales_90d_avg,
    sales_7d_avg / (sales_30d_avg + 1e-8) AS trend_7_30, sales_30d_avg / (sales_90d_avg + 1e-8) AS seasonality_index,
    CAST(isodow(m.date) - 1 AS INT) AS day_of_week, CAST(weekofyear(m.date) AS INT) AS week_of_year,
    CAST(m.date IN (SELECT start_date FROM holidays) AS INT) AS is_holiday, CAST(max(p.value) IS NOT NULL AS INT) AS promo_flag,
    coalesce(max(p.value), 0) AS promo_discount_pct, CASE WHEN last_day - m.date >= 90 THEN 'training' ELSE 'validation' END AS split
FROM means m LEFT JOIN promos p ON p.sku_id = m.sku_id AND m.date >= p.start_date AND m.date < p.end_date GROUP BY ALL
