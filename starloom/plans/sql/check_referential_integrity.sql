WITH r AS (
SELECT 'purchase_lines.order_id' AS child, 'purchases.order_id' AS parent, (SELECT count(*) FROM purchase_lines) AS child_rows, (SELECT count(*) FROM purchase_lines x WHERE NOT EXISTS (SELECT 1 FROM purchases y WHERE y.order_id = x.order_id)) AS violations
UNION ALL
SELECT 'purchases.customer_id' AS child, 'shoppers.customer_id' AS parent, (SELECT count(*) FROM purchases) AS child_rows, (SELECT count(*) FROM purchases x WHERE NOT EXISTS (SELECT 1 FROM shoppers y WHERE y.customer_id = x.customer_id)) AS violations
UNION ALL
SELECT 'purchase_lines.product_id' AS child, 'products.product_id' AS parent, (SELECT count(*) FROM purchase_lines) AS child_rows, (SELECT count(*) FROM purchase_lines x WHERE NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)) AS violations
UNION ALL
SELECT 'purchase_lines.seller_id' AS child, 'merchants.seller_id' AS parent, (SELECT count(*) FROM purchase_lines) AS child_rows, (SELECT count(*) FROM purchase_lines x WHERE NOT EXISTS (SELECT 1 FROM merchants y WHERE y.seller_id = x.seller_id)) AS violations
UNION ALL
SELECT 'products.product_category_name' AS child, 'category_names.product_category_name' AS parent, (SELECT count(*) FROM products) AS child_rows, (SELECT count(*) FROM products x WHERE NOT EXISTS (SELECT 1 FROM category_names y WHERE y.product_category_name = x.product_category_name)) AS violations
UNION ALL
SELECT 'shoppers.customer_zip_code_prefix' AS child, 'geo_points.geolocation_zip_code_prefix' AS parent, (SELECT count(*) FROM shoppers) AS child_rows, (SELECT count(*) FROM shoppers x WHERE NOT EXISTS (SELECT 1 FROM geo_points y WHERE y.geolocation_zip_code_prefix = x.customer_zip_code_prefix)) AS violations
UNION ALL
SELECT 'merchants.seller_zip_code_prefix' AS child, 'geo_points.geolocation_zip_code_prefix' AS parent, (SELECT count(*) FROM merchants) AS child_rows, (SELECT count(*) FROM merchants x WHERE NOT EXISTS (SELECT 1 FROM geo_points y WHERE y.geolocation_zip_code_prefix = x.seller_zip_code_prefix)) AS violations)
SELECT *, violations = 0 AS passed FROM r
