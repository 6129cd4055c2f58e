-- over: star
, per_seller AS (
  SELECT v.id_negocio_vendedor, CAST(sum(CAST(f.preco AS DECIMAL(38, 6))) AS DOUBLE) AS receita, count(DISTINCT f.id_pedido) AS pedidos
  FROM fato_vendas_exact f JOIN dim_vendedor v ON f.id_vendedor = v.id_vendedor
  GROUP BY v.id_negocio_vendedor),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY receita DESC NULLS LAST, id_negocio_vendedor) AS INTEGER) AS posicao,
         id_negocio_vendedor, receita, pedidos
  FROM per_seller)
SELECT * FROM ranked WHERE posicao <= 10
