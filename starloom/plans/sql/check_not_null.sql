WITH c AS (
SELECT 'shoppers' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'customer_unique_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE customer_unique_id IS NULL) AS violations FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS violations FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'customer_city' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE customer_city IS NULL) AS violations FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'customer_state' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE customer_state IS NULL) AS violations FROM shoppers
UNION ALL
SELECT 'merchants' AS table_name, 'seller_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE seller_id IS NULL) AS violations FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS violations FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'seller_city' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE seller_city IS NULL) AS violations FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'seller_state' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE seller_state IS NULL) AS violations FROM merchants
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_category_name IS NULL) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_name_lenght IS NULL) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_description_lenght IS NULL) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_photos_qty IS NULL) AS violations FROM products
UNION ALL
SELECT 'purchases' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'order_status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE order_status IS NULL) AS violations FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS violations FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'loaded_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE loaded_at IS NULL) AS violations FROM purchases
UNION ALL
SELECT 'purchase_lines' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'order_item_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE order_item_id IS NULL) AS violations FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'seller_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE seller_id IS NULL) AS violations FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'price' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE price IS NULL) AS violations FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'freight_value' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE freight_value IS NULL) AS violations FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'loaded_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE loaded_at IS NULL) AS violations FROM purchase_lines
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_category_name IS NULL) AS violations FROM category_names
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name_english' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_category_name_english IS NULL) AS violations FROM category_names
UNION ALL
SELECT 'geo_points' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS violations FROM geo_points
UNION ALL
SELECT 'geo_points' AS table_name, 'geolocation_lat' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE geolocation_lat IS NULL) AS violations FROM geo_points
UNION ALL
SELECT 'geo_points' AS table_name, 'geolocation_lng' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE geolocation_lng IS NULL) AS violations FROM geo_points
UNION ALL
SELECT 'geo_points' AS table_name, 'geolocation_city' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE geolocation_city IS NULL) AS violations FROM geo_points
UNION ALL
SELECT 'geo_points' AS table_name, 'geolocation_state' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE geolocation_state IS NULL) AS violations FROM geo_points)
SELECT *, violations = 0 AS passed FROM c
