SELECT store, dept, row_number() OVER largest_first AS rank, total::DOUBLE AS total_sales,
    total / nullif(sum(total) OVER (), 0) AS sales_share,
    sum(total) OVER largest_first / nullif(sum(total) OVER (), 0) AS cumulative_share
FROM (SELECT store, dept, total_sales::DECIMAL(38, 2) AS total FROM pairs)
WINDOW largest_first AS (ORDER BY total DESC, store, dept)
