SELECT * FROM csv_features
