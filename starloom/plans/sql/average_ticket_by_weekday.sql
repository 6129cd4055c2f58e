-- over: star
, w AS (
  SELECT t.nome_dia_semana, count(DISTINCT f.id_pedido) AS pedidos, CAST(sum(CAST(f.preco AS DECIMAL(38, 6))) AS DOUBLE) AS receita
  FROM fato_vendas_exact f JOIN dim_tempo t ON f.id_tempo = t.id_tempo
  GROUP BY t.nome_dia_semana)
SELECT nome_dia_semana, pedidos, receita, receita / pedidos AS ticket_medio FROM w
