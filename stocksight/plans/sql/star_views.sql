-- The star tables as CTEs: de-duplicated order lines and inventory snapshots,
-- parsed timestamps, calendar and delay measures, rolling safety stock,
-- reorder point and stock status, daily demand, and the supplier dimension.
WITH
orders_dedup AS (
    SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY order_item_id) = 1
),
orders_parsed AS (
    SELECT *,
        try_strptime(nullif(trim(order_date_dateorders), ''), '%m/%d/%Y %H:%M') AS odt,
        try_strptime(nullif(trim(shipping_date_dateorders), ''), '%m/%d/%Y %H:%M') AS sdt
    FROM orders_dedup
),
fact_orders AS (
    SELECT
        order_item_id, order_id, type, days_for_shipping_real, days_for_shipment_scheduled, benefit_per_order,
        sales_per_customer, delivery_status, late_delivery_risk, category_id, category_name, customer_city,
        customer_country, customer_segment, customer_state, department_id, department_name, market, order_city,
        order_country, odt AS order_date_dateorders, order_item_cardprod_id, order_item_discount,
        order_item_discount_rate, order_item_product_price, order_item_profit_ratio, order_item_quantity, sales,
        order_item_total, order_profit_per_order, order_region, order_state, order_status, product_card_id,
        product_category_id, product_name, product_price, sdt AS shipping_date_dateorders, shipping_mode,
        month(odt) AS order_month, quarter(odt) AS order_quarter, isodow(odt) - 1 AS order_day_of_week,
        CASE WHEN odt IS NULL THEN NULL WHEN isodow(odt) >= 6 THEN 1 ELSE 0 END AS order_is_weekend,
        weekofyear(odt) AS order_week_of_year,
        CAST(floor((epoch(sdt) - epoch(odt)) / 86400) AS BIGINT) AS actual_delay_days,
        days_for_shipping_real - days_for_shipment_scheduled AS delay_variance,
        CAST(odt AS DATE) AS order_date_only
    FROM orders_parsed
),
demand AS (
    SELECT order_date_only, category_name, order_region, CAST(sum(order_item_quantity) AS BIGINT) AS order_item_quantity
    FROM fact_orders
    WHERE order_date_only IS NOT NULL AND category_name IS NOT NULL AND order_region IS NOT NULL
    GROUP BY ALL
),
inv_dedup AS (
    SELECT * FROM store_inventory QUALIFY row_number() OVER (PARTITION BY date, product_id, store_id ORDER BY date) = 1
),
inv_calc AS (
    SELECT *,
        avg(units_sold) OVER w14 AS m14,
        stddev_samp(units_sold) OVER w14 AS s14,
        7 * avg(units_sold) OVER wexp AS rop
    FROM inv_dedup
    WINDOW
        w14 AS (PARTITION BY product_id ORDER BY date, store_id ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
        wexp AS (PARTITION BY product_id ORDER BY date, store_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
fact_inventory AS (
    SELECT
        CAST(strptime(date, '%Y-%m-%d') AS TIMESTAMP) AS date, store_id, product_id, category, region, inventory_level,
        units_sold, units_ordered, demand_forecast, price, discount, weather_condition, holiday_promotion,
        competitor_pricing, seasonality,
        month(strptime(date, '%Y-%m-%d')) AS date_month, weekofyear(strptime(date, '%Y-%m-%d')) AS date_week,
        isodow(strptime(date, '%Y-%m-%d')) - 1 AS date_day_of_week,
        m14 + 1.65 * coalesce(s14, 0) AS safety_stock, rop AS reorder_point,
        CASE WHEN inventory_level < m14 + 1.65 * coalesce(s14, 0) THEN 'Low'
             WHEN inventory_level > 2 * (m14 + 1.65 * coalesce(s14, 0)) THEN 'Excess'
             ELSE 'Optimal' END AS stock_status
    FROM inv_calc
),
survey AS (
    SELECT DISTINCT
        supplier AS supplier_id, quality AS quality_score, quantity AS quantity_score,
        conditions_and_method_of_payment AS payment_terms_score,
        serviceability_and_communicativeness_of_the_supplier AS service_score,
        reputation_of_the_supplier_and_its_competence AS reputation_score, flexibility AS flexibility_score,
        financial_condition_of_the_supplier AS financial_score, condition_of_the_suppliers_assets AS asset_condition_score,
        business_results_and_number_of_employees AS business_results_score, price AS price_score, delivery_time,
        suppliers_location_and_traffic_connections AS location_score
    FROM supplier_survey
),
survey_single AS (
    SELECT * FROM survey QUALIFY count(*) OVER (PARTITION BY supplier_id) = 1
),
survey_raw AS (
    SELECT *, 0.25 * quality_score + 0.20 * (10 - delivery_time) * 10 + 0.15 * price_score + 0.15 * reputation_score
        + 0.15 * financial_score + 0.10 * flexibility_score AS raw_score
    FROM survey_single
),
dim_suppliers AS (
    SELECT * EXCLUDE (raw_score),
        CASE WHEN max(raw_score) OVER () > min(raw_score) OVER ()
             THEN 100.0 * (raw_score - min(raw_score) OVER ()) / (max(raw_score) OVER () - min(raw_score) OVER ()) END
            AS supplier_overall_score
    FROM survey_raw
),
