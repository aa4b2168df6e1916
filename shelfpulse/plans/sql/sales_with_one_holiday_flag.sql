SELECT store, week_date, * EXCLUDE (store, week_date, store_type, store_size) FROM retail
