SELECT CAST(year(p.order_purchase_timestamp) AS INTEGER) AS ano,
       count(DISTINCT s.customer_unique_id) AS buyers, count(DISTINCT p.order_id) AS orders
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
GROUP BY 1
