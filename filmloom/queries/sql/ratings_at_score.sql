SELECT * FROM ratings WHERE rating = 1.5
