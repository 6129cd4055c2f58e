-- over: star
, daily AS (
  SELECT t.data, sum(CAST(f.preco AS DECIMAL(38, 6))) AS r
  FROM fato_vendas_exact f JOIN dim_tempo t ON f.id_tempo = t.id_tempo
  GROUP BY t.data)
SELECT t.data,
       CAST(coalesce(d.r, 0) AS DOUBLE) AS receita_dia,
       CAST(coalesce((SELECT sum(d2.r) FROM daily d2
                      WHERE d2.data BETWEEN CAST(t.data - INTERVAL 6 DAY AS DATE) AND t.data), 0) AS DOUBLE) AS receita_7d
FROM dim_tempo t LEFT JOIN daily d ON d.data = t.data
