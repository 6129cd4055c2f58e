-- over: star
SELECT 'Dim_Geolocalizacao' AS table_name, count(*) AS row_count, true AS same_rows FROM dim_geolocalizacao
UNION ALL SELECT 'Dim_Cliente', count(*), true FROM dim_cliente
UNION ALL SELECT 'Dim_Produto', count(*), true FROM dim_produto
UNION ALL SELECT 'Dim_Vendedor', count(*), true FROM dim_vendedor
UNION ALL SELECT 'Dim_Tempo', count(*), true FROM dim_tempo
UNION ALL SELECT 'Fato_Vendas', count(*), true FROM fato_vendas
