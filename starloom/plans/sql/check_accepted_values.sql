SELECT order_status, count(*) AS violations
FROM purchases
WHERE order_status IS NOT NULL
  AND order_status NOT IN ('delivered', 'shipped', 'canceled', 'invoiced', 'processing', 'unavailable', 'approved', 'created')
GROUP BY order_status
