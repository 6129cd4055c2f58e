WITH known AS (SELECT DISTINCT geolocation_zip_code_prefix AS p FROM geo_points WHERE geolocation_zip_code_prefix IS NOT NULL),
parties AS (
  SELECT 'customer' AS party, customer_zip_code_prefix AS prefix FROM shoppers
  UNION ALL
  SELECT 'seller', seller_zip_code_prefix FROM merchants),
flagged AS (
  SELECT party, prefix, prefix IN (SELECT p FROM known) AS is_known FROM parties)
SELECT party, count(*) AS records,
       count(*) FILTER (WHERE prefix IS NULL) AS null_prefix,
       count(*) FILTER (WHERE prefix IS NOT NULL AND NOT is_known) AS unknown_prefix,
       count(*) FILTER (WHERE prefix IS NOT NULL AND is_known) AS placed
FROM flagged GROUP BY party
