-- over: star
SELECT * FROM fato_vendas_exact
