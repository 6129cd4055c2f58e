WITH d AS (
SELECT 'shoppers' AS table_name, count(*) AS row_count, count(DISTINCT (customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)) AS distinct_rows FROM shoppers
UNION ALL
SELECT 'merchants' AS table_name, count(*) AS row_count, count(DISTINCT (seller_id, seller_zip_code_prefix, seller_city, seller_state)) AS distinct_rows FROM merchants
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count, count(DISTINCT (product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty)) AS distinct_rows FROM products
UNION ALL
SELECT 'purchases' AS table_name, count(*) AS row_count, count(DISTINCT (order_id, customer_id, order_status, order_purchase_timestamp, loaded_at)) AS distinct_rows FROM purchases
UNION ALL
SELECT 'purchase_lines' AS table_name, count(*) AS row_count, count(DISTINCT (order_id, order_item_id, product_id, seller_id, price, freight_value, loaded_at)) AS distinct_rows FROM purchase_lines
UNION ALL
SELECT 'category_names' AS table_name, count(*) AS row_count, count(DISTINCT (product_category_name, product_category_name_english)) AS distinct_rows FROM category_names
UNION ALL
SELECT 'geo_points' AS table_name, count(*) AS row_count, count(DISTINCT (geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state)) AS distinct_rows FROM geo_points)
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated FROM d
