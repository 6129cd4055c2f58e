WITH loads AS (
  SELECT DISTINCT date_trunc('month', loaded_at) AS m
  FROM (SELECT loaded_at FROM purchases UNION ALL SELECT loaded_at FROM purchase_lines)),
o AS (
  SELECT m, p.* FROM loads JOIN (SELECT DISTINCT * FROM purchases) p ON p.loaded_at < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, order_id ORDER BY loaded_at DESC) = 1),
l AS (
  SELECT m, i.* FROM loads JOIN (SELECT DISTINCT * FROM purchase_lines) i ON i.loaded_at < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, order_id, order_item_id ORDER BY loaded_at DESC) = 1),
b AS (
  SELECT m, order_id, count(*) AS itens, count(DISTINCT seller_id) AS vendedores,
         CAST(sum(CAST(price AS DECIMAL(38, 6))) AS DOUBLE) AS receita, CAST(sum(CAST(freight_value AS DECIMAL(38, 6))) AS DOUBLE) AS frete
  FROM l GROUP BY m, order_id),
s AS (SELECT DISTINCT customer_id, customer_unique_id FROM shoppers),
f AS (
  SELECT o.m, {'id_pedido': o.order_id, 'pessoa': s.customer_unique_id, 'data': CAST(o.order_purchase_timestamp AS DATE),
               'status': o.order_status, 'itens': coalesce(b.itens, 0), 'vendedores': coalesce(b.vendedores, 0),
               'receita': coalesce(b.receita, 0), 'frete': coalesce(b.frete, 0)} AS now
  FROM o LEFT JOIN s ON o.customer_id = s.customer_id LEFT JOIN b ON o.order_id = b.order_id AND o.m = b.m),
d AS (SELECT *, lag(now) OVER (PARTITION BY now.id_pedido ORDER BY m) AS before FROM f)
SELECT year(m) AS ano_carga, month(m) AS mes_carga, CASE WHEN before IS NULL THEN 'novo' ELSE 'alterado' END AS tipo,
       now.id_pedido AS id_pedido, now.pessoa AS id_negocio_cliente, now.data AS data, now.status AS status_pedido,
       now.itens AS itens, now.vendedores AS vendedores, now.receita AS receita, now.frete AS frete
FROM d WHERE before IS DISTINCT FROM now
