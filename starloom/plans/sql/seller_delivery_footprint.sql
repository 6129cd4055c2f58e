-- over: star
, s AS (
  SELECT v.estado_vendedor,
         CAST(sum(CAST(f.preco AS DECIMAL(38, 6))) AS DOUBLE) AS receita,
         CAST(coalesce(sum(CAST(f.preco AS DECIMAL(38, 6))) FILTER (WHERE v.estado_vendedor = c.estado_cliente), 0) AS DOUBLE) AS receita_no_estado,
         count(*) AS linhas
  FROM fato_vendas_exact f
  JOIN dim_vendedor v ON f.id_vendedor = v.id_vendedor
  JOIN dim_cliente c ON f.id_cliente = c.id_cliente
  GROUP BY v.estado_vendedor)
SELECT estado_vendedor, receita, receita_no_estado,
       CASE WHEN receita IS NULL OR receita = 0 THEN NULL ELSE (receita - receita_no_estado) * 100.0 / receita END AS fora_do_estado_pct,
       linhas
FROM s
