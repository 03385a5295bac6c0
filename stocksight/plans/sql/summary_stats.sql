, c AS (
    SELECT * FROM fact_inventory WHERE inventory_level IS NOT NULL AND units_sold IS NOT NULL AND units_ordered IS NOT NULL
      AND demand_forecast IS NOT NULL AND price IS NOT NULL AND discount IS NOT NULL AND competitor_pricing IS NOT NULL
      AND safety_stock IS NOT NULL AND reorder_point IS NOT NULL
),
l AS (
    UNPIVOT (SELECT CAST(inventory_level AS DOUBLE) AS inventory_level, CAST(units_sold AS DOUBLE) AS units_sold,
        CAST(units_ordered AS DOUBLE) AS units_ordered, demand_forecast, price, CAST(discount AS DOUBLE) AS discount,
        competitor_pricing, safety_stock, reorder_point FROM c)
    ON COLUMNS(*) INTO NAME measure VALUE value
)
SELECT measure, count(*) AS count, round(avg(value), 2) AS mean, round(stddev_samp(value), 2) AS std, round(min(value), 2) AS min,
    round(quantile_cont(value, 0.25), 2) AS q25, round(quantile_cont(value, 0.5), 2) AS q50, round(quantile_cont(value, 0.75), 2) AS q75,
    round(max(value), 2) AS max
FROM l GROUP BY 1
