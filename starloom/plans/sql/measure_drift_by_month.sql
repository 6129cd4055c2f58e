-- over: star
-- compare: rounded
, m AS (
  SELECT t.ano, t.mes, count(f.preco) AS count, avg(f.preco) AS mean, stddev_samp(f.preco) AS stddev,
         min(f.preco) AS min, max(f.preco) AS max
  FROM fato_vendas f JOIN dim_tempo t ON f.id_tempo = t.id_tempo
  GROUP BY t.ano, t.mes)
SELECT ano, mes, count, mean, stddev, min, max,
       CASE WHEN lag(mean) OVER (ORDER BY ano, mes) IS NULL OR lag(mean) OVER (ORDER BY ano, mes) = 0 THEN NULL
            ELSE (mean - lag(mean) OVER (ORDER BY ano, mes)) * 100.0 / lag(mean) OVER (ORDER BY ano, mes) END AS mean_change_pct
FROM m
