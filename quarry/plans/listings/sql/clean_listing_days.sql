SELECT * FROM days
