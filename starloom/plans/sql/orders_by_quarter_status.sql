-- over: star
SELECT t.ano, t.trimestre, f.status_pedido, count(DISTINCT f.id_pedido) AS pedidos, count(*) AS linhas
FROM fato_vendas_exact f JOIN dim_tempo t ON f.id_tempo = t.id_tempo
GROUP BY t.ano, t.trimestre, f.status_pedido
