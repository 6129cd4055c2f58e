-- over: star
SELECT v.id_negocio_vendedor, min(t.data) AS primeira_venda, max(t.data) AS ultima_venda,
       count(DISTINCT t.data) AS dias_ativos, count(DISTINCT f.id_pedido) AS pedidos
FROM fato_vendas_exact f
JOIN dim_vendedor v ON f.id_vendedor = v.id_vendedor
JOIN dim_tempo t ON f.id_tempo = t.id_tempo
GROUP BY v.id_negocio_vendedor
