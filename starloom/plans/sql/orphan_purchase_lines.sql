SELECT l.* FROM purchase_lines l
WHERE NOT EXISTS (SELECT 1 FROM purchases o WHERE o.order_id = l.order_id)
