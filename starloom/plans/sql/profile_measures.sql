-- over: star
-- compare: rounded
SELECT 'preco' AS measure, count(preco) AS count, avg(preco) AS mean, stddev_samp(preco) AS stddev,
       min(preco) AS min, max(preco) AS max
FROM fato_vendas
UNION ALL
SELECT 'valor_frete', count(valor_frete), avg(valor_frete), stddev_samp(valor_frete), min(valor_frete), max(valor_frete)
FROM fato_vendas
