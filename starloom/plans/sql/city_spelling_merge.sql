WITH RECURSIVE r AS (
  SELECT customer_zip_code_prefix AS prefix, customer_city AS city, customer_state AS state FROM shoppers
  UNION ALL SELECT seller_zip_code_prefix, seller_city, seller_state FROM merchants
  UNION ALL SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state FROM geo_points),
c AS (SELECT *, trim(regexp_replace(nfc_normalize(city), '\s+', ' ', 'g')) AS clean FROM r),
f AS (SELECT *, strip_accents(lower(clean)) AS folded, coalesce('=' || state, '') AS s FROM c),
p AS (SELECT DISTINCT s, prefix, folded FROM f),
l AS (
  SELECT DISTINCT a.s, a.folded AS a, b.folded AS b
  FROM p a JOIN p b ON a.s = b.s AND a.prefix = b.prefix AND levenshtein(a.folded, b.folded) = 1),
reach AS (
  SELECT DISTINCT s, folded AS a, folded AS b FROM p
  UNION SELECT reach.s, reach.a, l.b FROM reach JOIN l ON reach.s = l.s AND reach.b = l.a),
m AS (SELECT s, a AS folded, min(b) AS one FROM reach GROUP BY s, a),
n AS (SELECT f.s, m.one, f.clean, count(*) AS n FROM f JOIN m ON f.s = m.s AND f.folded = m.folded GROUP BY ALL),
best AS (SELECT s, one, clean FROM n QUALIFY row_number() OVER (PARTITION BY s, one ORDER BY n DESC, clean) = 1)
SELECT f.state AS estado, f.city AS cidade, count(*) AS linhas, best.clean AS cidade_unica
FROM f JOIN m ON f.s = m.s AND f.folded = m.folded JOIN best ON m.s = best.s AND m.one = best.one
GROUP BY ALL
