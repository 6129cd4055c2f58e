-- over: star
SELECT p.categoria_produto,
       CASE WHEN f.preco IS NULL OR isnan(f.preco) THEN 'null'
            WHEN f.preco < 0 THEN 'negative'
            WHEN f.preco < 50 THEN '0-50'
            WHEN f.preco < 100 THEN '50-100'
            WHEN f.preco < 200 THEN '100-200'
            WHEN f.preco < 500 THEN '200-500'
            ELSE '500+' END AS faixa,
       count(*) AS linhas
FROM fato_vendas_exact f JOIN dim_produto p ON f.id_produto = p.id_produto
GROUP BY 1, 2
