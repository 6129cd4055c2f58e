-- over: star
, oc AS (
  SELECT DISTINCT f.id_pedido, p.categoria_produto
  FROM fato_vendas_exact f JOIN dim_produto p ON f.id_produto = p.id_produto)
SELECT a.categoria_produto AS categoria_a, b.categoria_produto AS categoria_b, count(*) AS pedidos
FROM oc a JOIN oc b ON a.id_pedido = b.id_pedido AND a.categoria_produto < b.categoria_produto
GROUP BY a.categoria_produto, b.categoria_produto
