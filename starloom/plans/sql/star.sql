-- The retail star written as plain SQL joins, for engines with md5 and
-- regular expressions (DuckDB dialect).  Keys use the grain encoding of
-- starloom.functions.keys; the fact takes every key by a join.
dim_geolocalizacao AS (
  SELECT geolocation_zip_code_prefix,
         avg(CAST(geolocation_lat AS DOUBLE)) AS latitude,
         avg(CAST(geolocation_lng AS DOUBLE)) AS longitude,
         ('0x' || substr(md5(
            CASE WHEN geolocation_zip_code_prefix IS NULL THEN '~'
                 ELSE CAST(length(CAST(geolocation_zip_code_prefix AS VARCHAR)) AS VARCHAR) || ':' || CAST(geolocation_zip_code_prefix AS VARCHAR) END
         ), 1, 15))::BIGINT AS id_geolocalizacao
  FROM geo_points
  GROUP BY geolocation_zip_code_prefix),
customer_records AS (
  SELECT s.customer_id, s.customer_unique_id, s.customer_city, s.customer_state, g.id_geolocalizacao
  FROM shoppers s
  LEFT JOIN dim_geolocalizacao g ON s.customer_zip_code_prefix = g.geolocation_zip_code_prefix),
dim_cliente_rows AS (
  SELECT DISTINCT customer_unique_id AS id_negocio_cliente, customer_city AS cidade_cliente,
         customer_state AS estado_cliente, id_geolocalizacao
  FROM customer_records),
dim_cliente AS (
  SELECT *, ('0x' || substr(md5(
           CASE WHEN id_negocio_cliente IS NULL THEN '~' ELSE CAST(length(id_negocio_cliente) AS VARCHAR) || ':' || id_negocio_cliente END || '|' ||
           CASE WHEN cidade_cliente IS NULL THEN '~' ELSE CAST(length(cidade_cliente) AS VARCHAR) || ':' || cidade_cliente END || '|' ||
           CASE WHEN estado_cliente IS NULL THEN '~' ELSE CAST(length(estado_cliente) AS VARCHAR) || ':' || estado_cliente END || '|' ||
           CASE WHEN id_geolocalizacao IS NULL THEN '~' ELSE CAST(length(CAST(id_geolocalizacao AS VARCHAR)) AS VARCHAR) || ':' || CAST(id_geolocalizacao AS VARCHAR) END
         ), 1, 15))::BIGINT AS id_cliente
  FROM dim_cliente_rows),
dim_vendedor_rows AS (
  SELECT DISTINCT m.seller_id AS id_negocio_vendedor, m.seller_city AS cidade_vendedor,
         m.seller_state AS estado_vendedor, g.id_geolocalizacao
  FROM merchants m
  LEFT JOIN dim_geolocalizacao g ON m.seller_zip_code_prefix = g.geolocation_zip_code_prefix),
dim_vendedor AS (
  SELECT *, ('0x' || substr(md5(
           CASE WHEN id_negocio_vendedor IS NULL THEN '~' ELSE CAST(length(id_negocio_vendedor) AS VARCHAR) || ':' || id_negocio_vendedor END || '|' ||
           CASE WHEN cidade_vendedor IS NULL THEN '~' ELSE CAST(length(cidade_vendedor) AS VARCHAR) || ':' || cidade_vendedor END || '|' ||
           CASE WHEN estado_vendedor IS NULL THEN '~' ELSE CAST(length(estado_vendedor) AS VARCHAR) || ':' || estado_vendedor END || '|' ||
           CASE WHEN id_geolocalizacao IS NULL THEN '~' ELSE CAST(length(CAST(id_geolocalizacao AS VARCHAR)) AS VARCHAR) || ':' || CAST(id_geolocalizacao AS VARCHAR) END
         ), 1, 15))::BIGINT AS id_vendedor
  FROM dim_vendedor_rows),
dim_produto_rows AS (
  SELECT DISTINCT p.product_id AS id_negocio_produto,
         CASE WHEN n.product_category_name_english IS NULL OR n.product_category_name_english = '' THEN 'N/A'
              ELSE array_to_string(list_transform(
                     regexp_extract_all(replace(n.product_category_name_english, '_', ' '), '(\p{L}+|\P{L}+)'),
                     lambda w: upper(w[1:1]) || lower(w[2:])), '') END AS categoria_produto,
         p.product_photos_qty
  FROM products p
  LEFT JOIN category_names n ON p.product_category_name = n.product_category_name),
dim_produto AS (
  SELECT *, ('0x' || substr(md5(
           CASE WHEN id_negocio_produto IS NULL THEN '~' ELSE CAST(length(id_negocio_produto) AS VARCHAR) || ':' || id_negocio_produto END || '|' ||
           CASE WHEN categoria_produto IS NULL THEN '~' ELSE CAST(length(categoria_produto) AS VARCHAR) || ':' || categoria_produto END || '|' ||
           CASE WHEN product_photos_qty IS NULL THEN '~' ELSE CAST(length(CAST(product_photos_qty AS VARCHAR)) AS VARCHAR) || ':' || CAST(product_photos_qty AS VARCHAR) END
         ), 1, 15))::BIGINT AS id_produto
  FROM dim_produto_rows),
dim_tempo_days AS (
  SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS data
  FROM purchases WHERE order_purchase_timestamp IS NOT NULL),
dim_tempo AS (
  SELECT data, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes,
         CAST(day(data) AS INTEGER) AS dia, CAST(quarter(data) AS INTEGER) AS trimestre,
         strftime(data, '%a') AS nome_dia_semana,
         ('0x' || substr(md5(CAST(length(CAST(data AS VARCHAR)) AS VARCHAR) || ':' || CAST(data AS VARCHAR)), 1, 15))::BIGINT AS id_tempo
  FROM dim_tempo_days),
fact_base AS (
  SELECT l.order_id, l.product_id, l.seller_id, l.price, l.freight_value, o.order_status,
         o.order_purchase_timestamp, s.customer_unique_id, s.customer_city, s.customer_state, s.id_geolocalizacao
  FROM purchase_lines l
  JOIN purchases o ON l.order_id = o.order_id
  JOIN customer_records s ON o.customer_id = s.customer_id),
fato_vendas AS (
  SELECT p.id_produto, c.id_cliente, v.id_vendedor, t.id_tempo, b.order_id AS id_pedido,
         b.price AS preco, b.freight_value AS valor_frete, b.order_status AS status_pedido
  FROM fact_base b
  LEFT JOIN dim_produto p ON b.product_id = p.id_negocio_produto
  LEFT JOIN dim_cliente c ON b.customer_unique_id = c.id_negocio_cliente
  LEFT JOIN dim_vendedor v ON b.seller_id = v.id_negocio_vendedor
  LEFT JOIN dim_tempo t ON CAST(b.order_purchase_timestamp AS DATE) = t.data),
fato_vendas_exact AS (
  SELECT p.id_produto, c.id_cliente, v.id_vendedor, t.id_tempo, b.order_id AS id_pedido,
         b.price AS preco, b.freight_value AS valor_frete, b.order_status AS status_pedido
  FROM fact_base b
  LEFT JOIN dim_produto p ON b.product_id = p.id_negocio_produto
  LEFT JOIN dim_cliente c ON b.customer_unique_id = c.id_negocio_cliente
        AND b.customer_city IS NOT DISTINCT FROM c.cidade_cliente
        AND b.customer_state IS NOT DISTINCT FROM c.estado_cliente
        AND b.id_geolocalizacao IS NOT DISTINCT FROM c.id_geolocalizacao
  LEFT JOIN dim_vendedor v ON b.seller_id = v.id_negocio_vendedor
  LEFT JOIN dim_tempo t ON CAST(b.order_purchase_timestamp AS DATE) = t.data)
