WITH flagged AS (
  SELECT l.*, list_filter([
           CASE WHEN NOT EXISTS (SELECT 1 FROM purchases o WHERE o.order_id = l.order_id) THEN 'orphan_order' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) THEN 'unknown_product' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM merchants m WHERE m.seller_id = l.seller_id) THEN 'unknown_seller' END,
           CASE WHEN l.price IS NULL THEN 'null_price' END,
           CASE WHEN l.price < 0 THEN 'negative_price' END,
           CASE WHEN l.freight_value < 0 THEN 'negative_freight' END], lambda x: x IS NOT NULL) AS reasons
  FROM purchase_lines l)
SELECT *, len(reasons) > 0 AS quarantined FROM flagged
