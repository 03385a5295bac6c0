, l AS (
    SELECT sku_id, CAST(predicted AS DOUBLE) AS p FROM demand_forecasts
    QUALIFY row_number() OVER (PARTITION BY sku_id, date ORDER BY created_at DESC, model_version DESC) = 1
),
m AS (SELECT (1 + 20 / 100.0) * (1 + 10 / 100.0) * (1 - 5 / 100.0) AS mult)
SELECT sku_id, sum(p) AS baseline_total, sum(greatest(0, p * mult)) AS scenario_total, sum(greatest(0, p * mult)) - sum(p) AS delta_total,
    CASE WHEN sum(p) <> 0 THEN 100.0 * (sum(greatest(0, p * mult)) - sum(p)) / sum(p) END AS delta_pct, any_value(mult) AS multiplier
FROM l, m GROUP BY sku_id
