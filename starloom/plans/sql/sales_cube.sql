-- over: star
SELECT concat_ws(',', CASE WHEN grouping(t.ano) = 0 THEN 'ano' END, CASE WHEN grouping(p.categoria_produto) = 0 THEN 'categoria_produto' END,
                 CASE WHEN grouping(c.estado_cliente) = 0 THEN 'estado_cliente' END) AS eixos,
       t.ano, p.categoria_produto, c.estado_cliente, CAST(sum(CAST(f.preco AS DECIMAL(38, 6))) AS DOUBLE) AS receita,
       count(DISTINCT f.id_pedido) AS pedidos, count(*) AS linhas
FROM fato_vendas_exact f
JOIN dim_produto p ON f.id_produto = p.id_produto
JOIN dim_cliente c ON f.id_cliente = c.id_cliente
JOIN dim_tempo t ON f.id_tempo = t.id_tempo
GROUP BY CUBE (t.ano, p.categoria_produto, c.estado_cliente)
