SELECT p.product_category_name, count(*) AS product_rows, count(DISTINCT p.product_id) AS products
FROM products p
WHERE NOT EXISTS (SELECT 1 FROM category_names n WHERE n.product_category_name = p.product_category_name)
GROUP BY p.product_category_name
