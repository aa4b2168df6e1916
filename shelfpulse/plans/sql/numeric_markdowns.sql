SELECT store, week_date, markdown1, markdown2, markdown3, markdown4, markdown5 FROM features
