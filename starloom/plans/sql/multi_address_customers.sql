SELECT customer_unique_id,
       count(DISTINCT (customer_zip_code_prefix, customer_city, customer_state)) AS addresses,
       count(DISTINCT customer_id) AS records
FROM shoppers GROUP BY customer_unique_id
HAVING count(DISTINCT (customer_zip_code_prefix, customer_city, customer_state)) >= 2
