SELECT s.customer_unique_id, count(DISTINCT p.order_id) AS pedidos,
       min(p.order_purchase_timestamp) AS primeira_compra, max(p.order_purchase_timestamp) AS ultima_compra
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
GROUP BY s.customer_unique_id
HAVING count(DISTINCT p.order_id) >= 2
