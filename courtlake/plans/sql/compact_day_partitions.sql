SELECT * FROM box
