WITH checks AS (
SELECT CAST(1 AS INTEGER) AS seq, 'shoppers' AS table_name, 'not_null' AS check_name, 'customer_zip_code_prefix' AS column_name, CAST((SELECT count(*) FROM shoppers WHERE customer_zip_code_prefix IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT CAST(2 AS INTEGER) AS seq, 'shoppers' AS table_name, 'unique' AS check_name, 'customer_id' AS column_name, CAST((SELECT count(*) - count(DISTINCT customer_id) - CAST(count(*) FILTER (WHERE customer_id IS NULL) > 0 AS BIGINT) FROM shoppers) AS BIGINT) AS violations
UNION ALL
SELECT CAST(3 AS INTEGER) AS seq, 'purchases' AS table_name, 'unique' AS check_name, 'order_id' AS column_name, CAST((SELECT count(*) - count(DISTINCT order_id) - CAST(count(*) FILTER (WHERE order_id IS NULL) > 0 AS BIGINT) FROM purchases) AS BIGINT) AS violations
UNION ALL
SELECT CAST(4 AS INTEGER) AS seq, 'purchase_lines' AS table_name, 'unique' AS check_name, 'order_id,order_item_id' AS column_name, CAST((SELECT count(*) - count(DISTINCT (order_id, order_item_id)) FROM purchase_lines) AS BIGINT) AS violations
UNION ALL
SELECT CAST(5 AS INTEGER) AS seq, 'purchase_lines' AS table_name, 'referential_integrity' AS check_name, 'order_id' AS column_name, CAST((SELECT count(*) FROM purchase_lines x WHERE NOT EXISTS (SELECT 1 FROM purchases y WHERE y.order_id = x.order_id)) AS BIGINT) AS violations
UNION ALL
SELECT CAST(6 AS INTEGER) AS seq, 'purchases' AS table_name, 'referential_integrity' AS check_name, 'customer_id' AS column_name, CAST((SELECT count(*) FROM purchases x WHERE NOT EXISTS (SELECT 1 FROM shoppers y WHERE y.customer_id = x.customer_id)) AS BIGINT) AS violations
UNION ALL
SELECT CAST(7 AS INTEGER) AS seq, 'purchase_lines' AS table_name, 'referential_integrity' AS check_name, 'product_id' AS column_name, CAST((SELECT count(*) FROM purchase_lines x WHERE NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)) AS BIGINT) AS violations
UNION ALL
SELECT CAST(8 AS INTEGER) AS seq, 'purchase_lines' AS table_name, 'referential_integrity' AS check_name, 'seller_id' AS column_name, CAST((SELECT count(*) FROM purchase_lines x WHERE NOT EXISTS (SELECT 1 FROM merchants y WHERE y.seller_id = x.seller_id)) AS BIGINT) AS violations
UNION ALL
SELECT CAST(9 AS INTEGER) AS seq, 'purchases' AS table_name, 'accepted_values' AS check_name, 'order_status' AS column_name, CAST((SELECT count(*) FROM purchases WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'invoiced', 'processing', 'unavailable', 'approved', 'created')) AS BIGINT) AS violations
UNION ALL
SELECT CAST(10 AS INTEGER) AS seq, 'purchase_lines' AS table_name, 'non_negative' AS check_name, 'price' AS column_name, CAST((SELECT count(*) FROM purchase_lines WHERE price < 0) AS BIGINT) AS violations
UNION ALL
SELECT CAST(11 AS INTEGER) AS seq, 'purchase_lines' AS table_name, 'non_negative' AS check_name, 'freight_value' AS column_name, CAST((SELECT count(*) FROM purchase_lines WHERE freight_value < 0) AS BIGINT) AS violations)
SELECT seq, table_name, check_name, column_name, violations, violations = 0 AS passed FROM checks
