WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM purchases)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
l AS (
  SELECT * FROM (SELECT DISTINCT * FROM purchase_lines)
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY loaded_at DESC) = 1),
b AS (
  SELECT order_id, count(*) AS itens, count(DISTINCT seller_id) AS vendedores,
         CAST(sum(CAST(price AS DECIMAL(38, 6))) AS DOUBLE) AS receita, CAST(sum(CAST(freight_value AS DECIMAL(38, 6))) AS DOUBLE) AS frete
  FROM l GROUP BY order_id),
s AS (SELECT DISTINCT customer_id, customer_unique_id FROM shoppers)
SELECT o.order_id AS id_pedido, s.customer_unique_id AS id_negocio_cliente, CAST(o.order_purchase_timestamp AS DATE) AS data,
       o.order_status AS status_pedido, coalesce(b.itens, 0) AS itens, coalesce(b.vendedores, 0) AS vendedores,
       coalesce(b.receita, 0) AS receita, coalesce(b.frete, 0) AS frete
FROM o LEFT JOIN s ON o.customer_id = s.customer_id LEFT JOIN b ON o.order_id = b.order_id
