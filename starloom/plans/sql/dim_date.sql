-- over: star
SELECT * FROM dim_tempo
