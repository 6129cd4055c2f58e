-- over: star
-- compare: rounded
, pairs AS (
  SELECT c.estado_cliente, gc.latitude AS c_lat, gc.longitude AS c_lng, gs.latitude AS s_lat, gs.longitude AS s_lng
  FROM fato_vendas_exact f
  JOIN dim_cliente c ON f.id_cliente = c.id_cliente
  JOIN dim_vendedor v ON f.id_vendedor = v.id_vendedor
  JOIN dim_geolocalizacao gc ON c.id_geolocalizacao = gc.id_geolocalizacao
  JOIN dim_geolocalizacao gs ON v.id_geolocalizacao = gs.id_geolocalizacao
  WHERE gc.latitude IS NOT NULL AND gc.longitude IS NOT NULL AND gs.latitude IS NOT NULL AND gs.longitude IS NOT NULL),
km AS (
  SELECT estado_cliente,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(s_lat - c_lat) / 2), 2)
           + cos(radians(c_lat)) * cos(radians(s_lat)) * pow(sin(radians(s_lng - c_lng) / 2), 2)))) AS d
  FROM pairs)
SELECT estado_cliente, count(*) AS linhas, avg(d) AS distancia_media_km, max(d) AS distancia_max_km
FROM km GROUP BY estado_cliente
