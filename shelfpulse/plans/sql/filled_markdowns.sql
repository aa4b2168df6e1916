SELECT store, week_date, coalesce(COLUMNS('markdown.'), 0) AS "\0" FROM features
