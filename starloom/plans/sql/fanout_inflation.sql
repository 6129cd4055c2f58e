-- over: star
, d AS (SELECT count(*) AS rows_default, CAST(sum(CAST(preco AS DECIMAL(38, 6))) AS DOUBLE) AS revenue_default FROM fato_vendas),
e AS (SELECT count(*) AS rows_exact, CAST(sum(CAST(preco AS DECIMAL(38, 6))) AS DOUBLE) AS revenue_exact FROM fato_vendas_exact)
SELECT rows_default, rows_exact, revenue_default, revenue_exact,
       CASE WHEN revenue_exact IS NULL OR revenue_exact = 0 THEN NULL
            ELSE (revenue_default - revenue_exact) * 100.0 / revenue_exact END AS inflation_pct
FROM d, e
