-- over: star
SELECT p.categoria_produto, t.ano,
       CAST(sum(CAST(f.preco AS DECIMAL(38, 6))) AS DOUBLE) AS receita,
       count(*) AS linhas
FROM fato_vendas_exact f
JOIN dim_produto p ON f.id_produto = p.id_produto
JOIN dim_tempo t ON f.id_tempo = t.id_tempo
GROUP BY p.categoria_produto, t.ano
