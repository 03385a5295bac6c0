, p AS (SELECT store_id, product_id, CAST(date AS DATE) AS date FROM inv_dedup)
SELECT store_id, product_id, date, dayname(date) AS day_name, monthname(date) AS month_name,
    CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
    CAST(day(date) AS INTEGER) AS day_of_month, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
    CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend, CAST(day(date) = 1 AS INTEGER) AS is_month_start,
    CAST(date = last_day(date) AS INTEGER) AS is_month_end, CAST(date = last_day(date) AND month(date) % 3 = 0 AS INTEGER) AS is_quarter_end,
    sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos,
    sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos
FROM p
