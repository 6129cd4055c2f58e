-- over: star
SELECT c.estado_cliente, t.ano, t.mes, CAST(sum(CAST(f.preco AS DECIMAL(38, 6))) AS DOUBLE) AS receita,
       CAST(sum(CAST(f.valor_frete AS DECIMAL(38, 6))) AS DOUBLE) AS frete,
       count(DISTINCT f.id_pedido) AS pedidos, count(*) AS linhas
FROM fato_vendas_exact f
JOIN dim_cliente c ON f.id_cliente = c.id_cliente
JOIN dim_tempo t ON f.id_tempo = t.id_tempo
GROUP BY c.estado_cliente, t.ano, t.mes
