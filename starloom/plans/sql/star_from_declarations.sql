WITH place AS (SELECT n_nationkey, n_name, r_name FROM nation LEFT JOIN region ON n_regionkey = r_regionkey),
item AS (
  SELECT c_custkey, s_suppkey, o_orderdate
  FROM lineitem
  JOIN orders ON l_orderkey = o_orderkey
  JOIN part ON l_partkey = p_partkey
  LEFT JOIN customer ON o_custkey = c_custkey
  LEFT JOIN supplier ON l_suppkey = s_suppkey
)
SELECT 'Dim_Cliente' AS table_name, count(*) AS row_count, 0::BIGINT AS chaves_nulas
FROM (SELECT DISTINCT c_custkey, c_mktsegment, n_name, r_name FROM customer LEFT JOIN place ON c_nationkey = n_nationkey)
UNION ALL
SELECT 'Dim_Fornecedor', count(*), 0 FROM (SELECT DISTINCT s_suppkey, n_name, r_name FROM supplier LEFT JOIN place ON s_nationkey = n_nationkey)
UNION ALL
SELECT 'Dim_Peca', count(*), 0 FROM (SELECT DISTINCT p_partkey, p_brand, p_type FROM part)
UNION ALL
SELECT 'Dim_Data', count(DISTINCT o_orderdate::DATE), 0 FROM orders
UNION ALL
SELECT 'Fato_Itens', count(*), (3 * count(*) - count(c_custkey) - count(s_suppkey) - count(o_orderdate))::BIGINT FROM item
