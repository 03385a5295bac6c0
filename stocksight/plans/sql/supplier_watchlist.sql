SELECT id AS supplier_id, risk_score, esg_score,
    list_filter([CASE WHEN coalesce(risk_score > 70, false) THEN 'high_risk' END, CASE WHEN coalesce(esg_score < 60, false) THEN 'low_esg' END], lambda x: x IS NOT NULL) AS reasons
FROM supplier_master WHERE is_active AND (coalesce(risk_score > 70, false) OR coalesce(esg_score < 60, false))
