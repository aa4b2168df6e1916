SELECT * FROM store_figures
