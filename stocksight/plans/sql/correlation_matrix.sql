, c AS (
    SELECT CAST(inventory_level AS DOUBLE) AS inventory_level, CAST(units_sold AS DOUBLE) AS units_sold,
        CAST(units_ordered AS DOUBLE) AS units_ordered, demand_forecast, price, CAST(discount AS DOUBLE) AS discount,
        competitor_pricing, safety_stock, reorder_point
    FROM fact_inventory WHERE inventory_level IS NOT NULL AND units_sold IS NOT NULL AND units_ordered IS NOT NULL
      AND demand_forecast IS NOT NULL AND price IS NOT NULL AND discount IS NOT NULL AND competitor_pricing IS NOT NULL
      AND safety_stock IS NOT NULL AND reorder_point IS NOT NULL
),
l AS (SELECT row_number() OVER () AS rid, * FROM c),
u AS (UNPIVOT l ON COLUMNS(* EXCLUDE (rid)) INTO NAME m VALUE v)
SELECT a.m AS x, b.m AS y,
    round(CASE WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0 THEN covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END, 4) AS r
FROM u a JOIN u b ON a.rid = b.rid GROUP BY 1, 2
