-- over: star
SELECT v.estado_vendedor, c.estado_cliente, CAST(sum(CAST(f.preco AS DECIMAL(38, 6))) AS DOUBLE) AS receita, count(*) AS linhas
FROM fato_vendas_exact f
JOIN dim_vendedor v ON f.id_vendedor = v.id_vendedor
JOIN dim_cliente c ON f.id_cliente = c.id_cliente
GROUP BY v.estado_vendedor, c.estado_cliente
