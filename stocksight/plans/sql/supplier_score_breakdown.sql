SELECT supplier_id, 'Supplier ' || CAST(supplier_id AS VARCHAR) AS supplier_name, supplier_overall_score, quality_score,
    CAST((10 - delivery_time) * 10 AS DOUBLE) AS delivery_score, price_score AS price_competitiveness, service_score AS relationship,
    flexibility_score, financial_score
FROM dim_suppliers ORDER BY supplier_overall_score DESC NULLS LAST, supplier_id LIMIT 10
