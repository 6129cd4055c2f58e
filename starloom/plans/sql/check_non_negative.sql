SELECT 'price' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE price < 0) AS violations,
       min(price) AS min_value, count(*) FILTER (WHERE price < 0) = 0 AS passed
FROM purchase_lines
UNION ALL
SELECT 'freight_value', count(*), count(*) FILTER (WHERE freight_value < 0), min(freight_value),
       count(*) FILTER (WHERE freight_value < 0) = 0
FROM purchase_lines
