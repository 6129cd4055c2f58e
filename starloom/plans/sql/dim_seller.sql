-- over: star
SELECT * FROM dim_vendedor
