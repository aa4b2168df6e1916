SELECT store, week_date, markdown_total FROM promotions
