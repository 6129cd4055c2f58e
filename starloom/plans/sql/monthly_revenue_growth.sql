-- over: star
, m AS (
  SELECT t.ano, t.mes, CAST(sum(CAST(f.preco AS DECIMAL(38, 6))) AS DOUBLE) AS receita
  FROM fato_vendas_exact f JOIN dim_tempo t ON f.id_tempo = t.id_tempo
  GROUP BY t.ano, t.mes)
SELECT a.ano, a.mes, a.receita, b.receita AS receita_anterior,
       CASE WHEN b.receita IS NULL OR b.receita = 0 THEN NULL
            ELSE (a.receita - b.receita) * 100.0 / b.receita END AS crescimento_pct
FROM m a LEFT JOIN m b ON b.ano * 12 + b.mes = a.ano * 12 + a.mes - 1
