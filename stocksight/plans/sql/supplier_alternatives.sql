, risky AS (
    SELECT DISTINCT s.sku_id, s.supplier_id, m.risk_score FROM sku_sourcing s JOIN supplier_master m ON m.id = s.supplier_id
    JOIN sku_catalog c ON c.id = s.sku_id WHERE s.is_primary AND m.risk_score > 70 AND c.is_active
),
safe AS (
    SELECT DISTINCT s.sku_id, m.id AS alternative_id, m.risk_score AS alternative_risk FROM sku_sourcing s JOIN supplier_master m ON m.id = s.supplier_id
    WHERE m.is_active AND m.risk_score <= 70
)
SELECT r.*, alternative_id, alternative_risk,
    CASE WHEN alternative_id IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY r.sku_id, supplier_id ORDER BY alternative_risk, alternative_id) AS INT) END AS rank
FROM risky r LEFT JOIN safe s ON s.sku_id = r.sku_id
