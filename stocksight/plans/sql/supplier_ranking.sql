SELECT CAST(row_number() OVER (ORDER BY supplier_overall_score DESC NULLS LAST, supplier_id) AS INTEGER) AS rank,
    supplier_id, supplier_overall_score
FROM dim_suppliers ORDER BY rank
