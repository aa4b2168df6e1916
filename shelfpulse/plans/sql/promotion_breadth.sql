SELECT markdown_active_count, count(*) AS n_rows FROM promotions GROUP BY ALL
