SELECT CASE WHEN supplier_overall_score >= 75 THEN 'Low Risk' WHEN supplier_overall_score >= 50 THEN 'Medium Risk' ELSE 'High Risk' END AS band,
    count(*) AS suppliers, round(avg(supplier_overall_score), 2) AS avg_score
FROM dim_suppliers GROUP BY 1
