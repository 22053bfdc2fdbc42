SELECT * FROM shares
