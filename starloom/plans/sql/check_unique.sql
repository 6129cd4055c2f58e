WITH u AS (
SELECT 'shoppers' AS table_name, 'customer_id' AS key_columns, count(*) AS row_count, CAST(count(DISTINCT customer_id) + CAST(count(*) FILTER (WHERE customer_id IS NULL) > 0 AS BIGINT) AS BIGINT) AS distinct_keys FROM shoppers
UNION ALL
SELECT 'merchants' AS table_name, 'seller_id' AS key_columns, count(*) AS row_count, CAST(count(DISTINCT seller_id) + CAST(count(*) FILTER (WHERE seller_id IS NULL) > 0 AS BIGINT) AS BIGINT) AS distinct_keys FROM merchants
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_columns, count(*) AS row_count, CAST(count(DISTINCT product_id) + CAST(count(*) FILTER (WHERE product_id IS NULL) > 0 AS BIGINT) AS BIGINT) AS distinct_keys FROM products
UNION ALL
SELECT 'purchases' AS table_name, 'order_id' AS key_columns, count(*) AS row_count, CAST(count(DISTINCT order_id) + CAST(count(*) FILTER (WHERE order_id IS NULL) > 0 AS BIGINT) AS BIGINT) AS distinct_keys FROM purchases
UNION ALL
SELECT 'purchase_lines' AS table_name, 'order_id,order_item_id' AS key_columns, count(*) AS row_count, CAST(count(DISTINCT (order_id, order_item_id)) AS BIGINT) AS distinct_keys FROM purchase_lines
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name' AS key_columns, count(*) AS row_count, CAST(count(DISTINCT product_category_name) + CAST(count(*) FILTER (WHERE product_category_name IS NULL) > 0 AS BIGINT) AS BIGINT) AS distinct_keys FROM category_names)
SELECT table_name, key_columns, row_count, distinct_keys, row_count - distinct_keys AS violations, row_count = distinct_keys AS passed FROM u
