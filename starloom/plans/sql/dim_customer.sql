-- over: star
SELECT * FROM dim_cliente
