SELECT s.store_id AS source_store, s.region AS source_region, s.ex AS excess_rows,
    d.store_id AS destination_store, d.region AS destination_region, d.lo AS low_rows
FROM
    (SELECT store_id, region, count(*) FILTER (WHERE stock_status = 'Excess') AS ex FROM fact_inventory GROUP BY 1, 2
     ORDER BY ex DESC, store_id, region LIMIT 1) s,
    (SELECT store_id, region, count(*) FILTER (WHERE stock_status = 'Low') AS lo FROM fact_inventory GROUP BY 1, 2
     ORDER BY lo DESC, store_id, region LIMIT 1) d
