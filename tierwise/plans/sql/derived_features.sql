SELECT * FROM derived
