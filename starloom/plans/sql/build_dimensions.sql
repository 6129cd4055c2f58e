-- over: star
SELECT 'Dim_Geolocalizacao' AS dimension, 'id_geolocalizacao' AS key_column, count(*) AS row_count, count(DISTINCT id_geolocalizacao) AS distinct_keys FROM dim_geolocalizacao
UNION ALL SELECT 'Dim_Cliente', 'id_cliente', count(*), count(DISTINCT id_cliente) FROM dim_cliente
UNION ALL SELECT 'Dim_Produto', 'id_produto', count(*), count(DISTINCT id_produto) FROM dim_produto
UNION ALL SELECT 'Dim_Vendedor', 'id_vendedor', count(*), count(DISTINCT id_vendedor) FROM dim_vendedor
UNION ALL SELECT 'Dim_Tempo', 'id_tempo', count(*), count(DISTINCT id_tempo) FROM dim_tempo
