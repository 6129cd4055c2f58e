-- over: star
-- compare: rounded
, points AS (
  SELECT id_geolocalizacao, geolocation_zip_code_prefix AS cep, radians(latitude) AS lat, radians(longitude) AS lng
  FROM dim_geolocalizacao WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
persons AS (
  SELECT p.cep, p.lat, p.lng, count(DISTINCT c.id_negocio_cliente) AS pessoas
  FROM points p JOIN dim_cliente c ON p.id_geolocalizacao = c.id_geolocalizacao GROUP BY ALL),
sellers AS (
  SELECT DISTINCT v.id_negocio_vendedor, p.lat, p.lng FROM points p JOIN dim_vendedor v ON p.id_geolocalizacao = v.id_geolocalizacao),
d AS (
  SELECT a.cep, b.id_negocio_vendedor, a.pessoas,
         2 * 6371.0 * asin(least(1.0, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2))) AS km
  FROM persons a, sellers b)
SELECT cep, id_negocio_vendedor, min(km) AS distancia_km, pessoas FROM d WHERE km <= 50 GROUP BY cep, id_negocio_vendedor, pessoas
