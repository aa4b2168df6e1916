SELECT * FROM gaps
