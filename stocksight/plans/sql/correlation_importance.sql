, c AS (
    SELECT * FROM fact_inventory WHERE inventory_level IS NOT NULL AND units_sold IS NOT NULL AND units_ordered IS NOT NULL
      AND demand_forecast IS NOT NULL AND price IS NOT NULL AND discount IS NOT NULL AND competitor_pricing IS NOT NULL
      AND safety_stock IS NOT NULL AND reorder_point IS NOT NULL
),
r AS (
    SELECT 'price' AS feature, corr(price, units_sold) AS r FROM c
    UNION ALL SELECT 'discount', corr(discount, units_sold) FROM c
    UNION ALL SELECT 'competitor_pricing', corr(competitor_pricing, units_sold) FROM c
    UNION ALL SELECT 'demand_forecast', corr(demand_forecast, units_sold) FROM c
    UNION ALL SELECT 'inventory_level', corr(inventory_level, units_sold) FROM c
    UNION ALL SELECT 'safety_stock', corr(safety_stock, units_sold) FROM c
    UNION ALL SELECT 'reorder_point', corr(reorder_point, units_sold) FROM c
    UNION ALL SELECT 'units_ordered', corr(units_ordered, units_sold) FROM c
)
SELECT feature, r, round(abs(r) / sum(abs(r)) OVER (), 4) AS importance, r > 0 AS positive,
    CASE WHEN abs(r) > 0.5 THEN 'strong' WHEN abs(r) > 0.3 THEN 'moderate' ELSE 'weak' END AS strength
FROM r
