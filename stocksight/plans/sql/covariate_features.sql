SELECT store_id, product_id, CAST(date AS DATE) AS date, coalesce(holiday_promotion, 0) AS promo, CAST(0 AS BIGINT) AS holiday,
    5.0 AS weather_index, coalesce(competitor_pricing, 100.0) AS competitor_price,
    coalesce(holiday_promotion, 0) * day(CAST(date AS DATE)) AS promo_x_dom, 0.0 AS weather_x_holiday,
    CASE WHEN units_sold IS NOT NULL THEN ln(1 + greatest(units_sold, 0)) END AS log_target
FROM inv_dedup
