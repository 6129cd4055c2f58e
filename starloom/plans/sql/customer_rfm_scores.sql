-- over: star
, c AS (
  SELECT c.id_negocio_cliente, CAST(sum(CAST(f.preco AS DECIMAL(38, 6))) AS DOUBLE) AS receita, count(DISTINCT f.id_pedido) AS pedidos,
         max(t.data) AS ultima_data
  FROM fato_vendas_exact f
  JOIN dim_cliente c ON f.id_cliente = c.id_cliente
  JOIN dim_tempo t ON f.id_tempo = t.id_tempo
  GROUP BY c.id_negocio_cliente),
r AS (
  SELECT *, count(*) OVER () AS n, max(ultima_data) OVER () AS latest, rank() OVER (ORDER BY ultima_data) - 1 AS b1,
         rank() OVER (ORDER BY pedidos) - 1 AS b2, rank() OVER (ORDER BY round(receita, 2) NULLS FIRST) - 1 AS b3
  FROM c)
SELECT id_negocio_cliente, CAST(latest - ultima_data AS INTEGER) AS dias, pedidos, receita, CAST(1 + 5 * b1 // n AS INTEGER) AS nota_recencia,
       CAST(1 + 5 * b2 // n AS INTEGER) AS nota_frequencia, CAST(1 + 5 * b3 // n AS INTEGER) AS nota_valor
FROM r
