SELECT * FROM csv_stores
