SELECT * FROM retail
