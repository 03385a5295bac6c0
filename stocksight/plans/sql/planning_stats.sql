, pos AS (SELECT * FROM stock_positions QUALIFY row_number() OVER (PARTITION BY sku_id, warehouse_id ORDER BY sku_id) = 1),
st AS (
    SELECT c.id AS sku_id, i.store_id AS warehouse_id, avg(units_sold) AS m, stddev_samp(units_sold) AS s, sum(units_sold) AS tot,
        avg(inventory_level) AS lvl, count(*) FILTER (WHERE inventory_level = 0) AS so
    FROM inv_dedup i JOIN sku_catalog c ON c.sku = i.product_id
    WHERE i.date BETWEEN '2026-06-01' AND '2026-06-30' GROUP BY 1, 2
)
SELECT p.sku_id, p.warehouse_id, st.m AS avg_demand_30d, st.s AS demand_std_30d,
    CASE WHEN st.m <> 0 THEN p.quantity_on_hand / st.m END AS days_of_supply,
    CASE WHEN st.lvl <> 0 THEN st.tot / st.lvl END AS turnover_30d, st.so AS stockout_days
FROM pos p JOIN st ON st.sku_id = p.sku_id AND st.warehouse_id = p.warehouse_id
