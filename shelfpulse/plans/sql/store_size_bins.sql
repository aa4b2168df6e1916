SELECT * FROM binned_stores
