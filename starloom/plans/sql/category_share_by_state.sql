-- over: star
, g AS (
  SELECT c.estado_cliente, p.categoria_produto, sum(CAST(f.preco AS DECIMAL(38, 6))) AS r
  FROM fato_vendas_exact f
  JOIN dim_cliente c ON f.id_cliente = c.id_cliente
  JOIN dim_produto p ON f.id_produto = p.id_produto
  GROUP BY c.estado_cliente, p.categoria_produto),
tot AS (SELECT estado_cliente, sum(r) AS t FROM g GROUP BY estado_cliente)
SELECT g.estado_cliente, g.categoria_produto, CAST(g.r AS DOUBLE) AS receita,
       CASE WHEN tot.t IS NULL OR tot.t = 0 THEN NULL
            ELSE CAST(g.r AS DOUBLE) * 100.0 / CAST(tot.t AS DOUBLE) END AS share_pct
FROM g JOIN tot ON g.estado_cliente IS NOT DISTINCT FROM tot.estado_cliente
