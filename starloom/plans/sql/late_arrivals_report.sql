WITH p AS (
  SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS ano, CAST(month(order_purchase_timestamp) AS INTEGER) AS mes,
         epoch_us(loaded_at) - epoch_us(order_purchase_timestamp) AS late
  FROM purchases WHERE order_purchase_timestamp IS NOT NULL)
SELECT ano, mes, count(*) AS rows,
       count(*) FILTER (WHERE late > 86400000000) AS late_1d,
       count(*) FILTER (WHERE late > 7 * 86400000000) AS late_7d,
       count(*) FILTER (WHERE late > 30 * 86400000000) AS late_30d,
       CAST(floor(max(late) / 86400000000.0) AS BIGINT) AS max_late_days
FROM p GROUP BY ano, mes
