SELECT supplier_id, supplier_overall_score,
    CASE WHEN supplier_overall_score >= 75 THEN 'Low' WHEN supplier_overall_score >= 50 THEN 'Medium'
         WHEN supplier_overall_score >= 35 THEN 'High' ELSE 'Critical' END AS risk_level
FROM dim_suppliers
