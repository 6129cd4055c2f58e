WITH eff AS (
  SELECT customer_id, min(order_purchase_timestamp) AS effective
  FROM purchases WHERE order_purchase_timestamp IS NOT NULL GROUP BY customer_id),
rec AS (
  SELECT DISTINCT s.customer_id, s.customer_unique_id, s.customer_zip_code_prefix, s.customer_city, s.customer_state, e.effective
  FROM shoppers s JOIN eff e ON s.customer_id = e.customer_id),
ordered AS (
  SELECT *, row_number() OVER w AS rn,
         lag(customer_zip_code_prefix) OVER w AS p_zip, lag(customer_city) OVER w AS p_city, lag(customer_state) OVER w AS p_state
  FROM rec
  WINDOW w AS (PARTITION BY customer_unique_id ORDER BY effective, customer_zip_code_prefix NULLS FIRST,
               customer_city NULLS FIRST, customer_state NULLS FIRST)),
starts AS (
  SELECT * FROM ordered
  WHERE rn = 1 OR p_zip IS DISTINCT FROM customer_zip_code_prefix OR p_city IS DISTINCT FROM customer_city
        OR p_state IS DISTINCT FROM customer_state)
SELECT customer_unique_id AS id_negocio_cliente, CAST(row_number() OVER v AS INTEGER) AS versao,
       customer_zip_code_prefix AS cep, customer_city AS cidade_cliente, customer_state AS estado_cliente,
       effective AS valido_de, lead(effective) OVER v AS valido_ate, lead(effective) OVER v IS NULL AS atual
FROM starts
WINDOW v AS (PARTITION BY customer_unique_id ORDER BY effective, customer_zip_code_prefix NULLS FIRST,
             customer_city NULLS FIRST, customer_state NULLS FIRST)
