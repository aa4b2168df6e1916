SELECT row_number() OVER (ORDER BY f) AS rank, * FROM features f QUALIFY rank <= 5
