-- over: star
, first_order AS (
  SELECT customer_id, min(order_purchase_timestamp) AS effective
  FROM purchases WHERE order_purchase_timestamp IS NOT NULL GROUP BY customer_id),
records AS (
  SELECT DISTINCT s.customer_id, s.customer_unique_id AS person, s.customer_zip_code_prefix AS cep, s.customer_city AS city,
         s.customer_state AS state, f.effective
  FROM shoppers s JOIN first_order f ON s.customer_id = f.customer_id),
marked AS (
  SELECT *, row_number() OVER w = 1 OR lag(cep) OVER w IS DISTINCT FROM cep OR lag(city) OVER w IS DISTINCT FROM city
            OR lag(state) OVER w IS DISTINCT FROM state AS starts
  FROM records WINDOW w AS (PARTITION BY person ORDER BY effective, cep NULLS FIRST, city NULLS FIRST, state NULLS FIRST)),
versions AS (
  SELECT person, cep, city, state, effective AS since, row_number() OVER w AS version, lead(effective) OVER w AS until
  FROM marked WHERE starts WINDOW w AS (PARTITION BY person ORDER BY effective, cep NULLS FIRST, city NULLS FIRST, state NULLS FIRST))
SELECT p.id_produto, b.customer_unique_id AS id_negocio_cliente, CAST(v.version AS INTEGER) AS versao, v.cep,
       v.city AS cidade_cliente, v.state AS estado_cliente, s.id_vendedor, t.id_tempo, b.order_id AS id_pedido, b.price AS preco,
       b.freight_value AS valor_frete, b.order_status AS status_pedido
FROM fact_base b
LEFT JOIN dim_produto p ON b.product_id = p.id_negocio_produto
LEFT JOIN dim_vendedor s ON b.seller_id = s.id_negocio_vendedor
LEFT JOIN dim_tempo t ON CAST(b.order_purchase_timestamp AS DATE) = t.data
LEFT JOIN versions v ON b.customer_unique_id = v.person AND v.since <= b.order_purchase_timestamp
     AND (v.until IS NULL OR v.until > b.order_purchase_timestamp)
