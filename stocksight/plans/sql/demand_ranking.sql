SELECT value, quantity, rank FROM (
    SELECT category_name AS value, sum(order_item_quantity) AS quantity,
        CAST(row_number() OVER (ORDER BY sum(order_item_quantity) DESC, category_name) AS INTEGER) AS rank
    FROM demand GROUP BY 1
) WHERE rank <= 10 ORDER BY rank
