-- over: star
SELECT * FROM dim_geolocalizacao
