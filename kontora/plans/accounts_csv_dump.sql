-- Natural accounts whose code has exactly twelve characters.
SELECT * FROM dim_artskonti WHERE length(kode) = 12
