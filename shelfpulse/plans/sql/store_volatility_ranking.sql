SELECT ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY direction * round(cv_sales, 11), store) AS rank,
    s.*
FROM store_figures s,
    (VALUES ('highest_cv', -1), ('most_volatile', -1), ('most_stable', 1)) lists(ranking, direction)
WHERE mean_sales > 0 OR ranking = 'highest_cv'
QUALIFY rank <= 10
