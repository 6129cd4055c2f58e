-- over: star
SELECT * FROM dim_produto
