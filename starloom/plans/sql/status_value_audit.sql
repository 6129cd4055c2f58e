WITH s AS (
  SELECT order_status, count(*) AS rows,
         lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS normalized
  FROM purchases GROUP BY order_status)
SELECT order_status, rows, normalized,
       coalesce(order_status IN ('delivered', 'shipped', 'canceled', 'invoiced', 'processing', 'unavailable', 'approved', 'created'), false) AS accepted_raw,
       coalesce(normalized IN ('delivered', 'shipped', 'canceled', 'invoiced', 'processing', 'unavailable', 'approved', 'created'), false) AS accepted_normalized
FROM s
