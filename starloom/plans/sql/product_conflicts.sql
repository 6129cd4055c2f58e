SELECT product_id,
       count(DISTINCT (product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty)) AS versions,
       count(*) AS rows
FROM products GROUP BY product_id
HAVING count(DISTINCT (product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty)) >= 2
