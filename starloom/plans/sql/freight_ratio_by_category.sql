-- over: star
, c AS (
  SELECT p.categoria_produto, CAST(sum(CAST(f.preco AS DECIMAL(38, 6))) AS DOUBLE) AS receita,
         CAST(sum(CAST(f.valor_frete AS DECIMAL(38, 6))) AS DOUBLE) AS frete, count(*) AS linhas
  FROM fato_vendas_exact f JOIN dim_produto p ON f.id_produto = p.id_produto
  GROUP BY p.categoria_produto)
SELECT categoria_produto, receita, frete,
       CASE WHEN receita IS NULL OR receita = 0 THEN NULL ELSE frete / receita END AS razao_frete, linhas
FROM c
