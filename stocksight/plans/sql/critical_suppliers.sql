SELECT supplier_id, 'Supplier ' || CAST(supplier_id AS VARCHAR) AS supplier_name, supplier_overall_score
FROM dim_suppliers WHERE supplier_overall_score < 35 ORDER BY supplier_overall_score, supplier_id LIMIT 10
