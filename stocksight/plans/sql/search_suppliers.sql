SELECT id, name, country, risk_score,
    CASE WHEN risk_score < 45 THEN 'low' WHEN risk_score < 65 THEN 'medium' WHEN risk_score < 80 THEN 'high' WHEN risk_score >= 80 THEN 'critical' END AS level
FROM supplier_master ORDER BY name, id
