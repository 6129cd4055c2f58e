WITH o AS (
  SELECT l.order_id, CAST(count(DISTINCT l.order_item_id) AS INTEGER) AS itens
  FROM purchase_lines l
  WHERE l.order_id IN (SELECT order_id FROM purchases)
  GROUP BY l.order_id)
SELECT itens, count(*) AS pedidos FROM o GROUP BY itens
