SELECT c.id AS sku_id, c.category, i.store_id AS warehouse_id, CAST(i.date AS DATE) AS date, i.units_sold,
    i.units_sold * i.price AS revenue, i.price, i.holiday_promotion AS promo
FROM inv_dedup i JOIN sku_catalog c ON c.sku = i.product_id
WHERE CAST(i.date AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2026-07-01' AND i.units_sold IS NOT NULL
