, po AS (SELECT DISTINCT id, upper(currency) AS currency FROM purchase_orders WHERE status <> 'CANCELLED'),
items AS (SELECT DISTINCT line_id, po_id, sku_id, quantity, unit_price FROM purchase_order_lines)
SELECT line_id, sku_id, currency, unit_price, min(unit_price) OVER m AS market_min, avg(CAST(unit_price AS DOUBLE)) OVER m AS market_avg, max(unit_price) OVER m AS market_max,
    100 * percent_rank() OVER (PARTITION BY sku_id, currency ORDER BY unit_price) AS percentile,
    CAST((unit_price - min(unit_price) OVER m) * quantity AS DOUBLE) AS savings
FROM items JOIN po ON po.id = po_id WINDOW m AS (PARTITION BY sku_id, currency)
