-- over: star
, checks AS (
SELECT CAST(1 AS INTEGER) AS seq, 'Dim_Geolocalizacao' AS table_name, 'not_null' AS check_name, 'id_geolocalizacao' AS column_name, CAST((SELECT count(*) FROM dim_geolocalizacao WHERE id_geolocalizacao IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT CAST(2 AS INTEGER) AS seq, 'Dim_Geolocalizacao' AS table_name, 'unique' AS check_name, 'id_geolocalizacao' AS column_name, CAST((SELECT count(*) - count(DISTINCT id_geolocalizacao) - CAST(count(*) FILTER (WHERE id_geolocalizacao IS NULL) > 0 AS BIGINT) FROM dim_geolocalizacao) AS BIGINT) AS violations
UNION ALL
SELECT CAST(3 AS INTEGER) AS seq, 'Dim_Cliente' AS table_name, 'not_null' AS check_name, 'id_cliente' AS column_name, CAST((SELECT count(*) FROM dim_cliente WHERE id_cliente IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT CAST(4 AS INTEGER) AS seq, 'Dim_Cliente' AS table_name, 'unique' AS check_name, 'id_cliente' AS column_name, CAST((SELECT count(*) - count(DISTINCT id_cliente) - CAST(count(*) FILTER (WHERE id_cliente IS NULL) > 0 AS BIGINT) FROM dim_cliente) AS BIGINT) AS violations
UNION ALL
SELECT CAST(5 AS INTEGER) AS seq, 'Dim_Produto' AS table_name, 'not_null' AS check_name, 'id_produto' AS column_name, CAST((SELECT count(*) FROM dim_produto WHERE id_produto IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT CAST(6 AS INTEGER) AS seq, 'Dim_Produto' AS table_name, 'unique' AS check_name, 'id_produto' AS column_name, CAST((SELECT count(*) - count(DISTINCT id_produto) - CAST(count(*) FILTER (WHERE id_produto IS NULL) > 0 AS BIGINT) FROM dim_produto) AS BIGINT) AS violations
UNION ALL
SELECT CAST(7 AS INTEGER) AS seq, 'Dim_Vendedor' AS table_name, 'not_null' AS check_name, 'id_vendedor' AS column_name, CAST((SELECT count(*) FROM dim_vendedor WHERE id_vendedor IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT CAST(8 AS INTEGER) AS seq, 'Dim_Vendedor' AS table_name, 'unique' AS check_name, 'id_vendedor' AS column_name, CAST((SELECT count(*) - count(DISTINCT id_vendedor) - CAST(count(*) FILTER (WHERE id_vendedor IS NULL) > 0 AS BIGINT) FROM dim_vendedor) AS BIGINT) AS violations
UNION ALL
SELECT CAST(9 AS INTEGER) AS seq, 'Dim_Tempo' AS table_name, 'not_null' AS check_name, 'id_tempo' AS column_name, CAST((SELECT count(*) FROM dim_tempo WHERE id_tempo IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT CAST(10 AS INTEGER) AS seq, 'Dim_Tempo' AS table_name, 'unique' AS check_name, 'id_tempo' AS column_name, CAST((SELECT count(*) - count(DISTINCT id_tempo) - CAST(count(*) FILTER (WHERE id_tempo IS NULL) > 0 AS BIGINT) FROM dim_tempo) AS BIGINT) AS violations
UNION ALL
SELECT CAST(11 AS INTEGER) AS seq, 'Fato_Vendas' AS table_name, 'referential_integrity' AS check_name, 'id_produto' AS column_name, CAST((SELECT count(*) FROM fato_vendas f WHERE NOT EXISTS (SELECT 1 FROM dim_produto d WHERE d.id_produto = f.id_produto)) AS BIGINT) AS violations
UNION ALL
SELECT CAST(12 AS INTEGER) AS seq, 'Fato_Vendas' AS table_name, 'accepted_values' AS check_name, 'status_pedido' AS column_name, CAST((SELECT count(*) FROM fato_vendas WHERE status_pedido NOT IN ('delivered', 'shipped', 'canceled', 'invoiced', 'processing', 'unavailable', 'approved', 'created')) AS BIGINT) AS violations
UNION ALL
SELECT CAST(13 AS INTEGER) AS seq, 'Fato_Vendas' AS table_name, 'non_negative' AS check_name, 'preco' AS column_name, CAST((SELECT count(*) FROM fato_vendas WHERE preco < 0) AS BIGINT) AS violations)
SELECT seq, table_name, check_name, column_name, violations, violations = 0 AS passed FROM checks
