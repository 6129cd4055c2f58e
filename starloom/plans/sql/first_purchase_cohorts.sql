WITH m AS (
  SELECT DISTINCT s.customer_unique_id AS person, CAST(date_trunc('month', p.order_purchase_timestamp) AS DATE) AS mes
  FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
  WHERE p.order_purchase_timestamp IS NOT NULL),
c AS (SELECT person, min(mes) AS coorte FROM m GROUP BY person)
SELECT c.coorte,
       CAST((year(m.mes) * 12 + month(m.mes)) - (year(c.coorte) * 12 + month(c.coorte)) AS INTEGER) AS meses,
       count(*) AS pessoas
FROM m JOIN c ON m.person = c.person
GROUP BY 1, 2
