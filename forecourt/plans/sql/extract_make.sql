SELECT * FROM makes
