-- over: star
, c AS (
  SELECT c.id_negocio_cliente, CAST(sum(CAST(f.preco AS DECIMAL(38, 6))) AS DOUBLE) AS receita, count(DISTINCT f.id_pedido) AS pedidos,
         min(t.data) AS primeira_data, max(t.data) AS ultima_data
  FROM fato_vendas_exact f
  JOIN dim_cliente c ON f.id_cliente = c.id_cliente
  JOIN dim_tempo t ON f.id_tempo = t.id_tempo
  GROUP BY c.id_negocio_cliente)
SELECT id_negocio_cliente, receita, pedidos, receita / pedidos AS ticket_medio, primeira_data, ultima_data FROM c
