SELECT dept, total_sales, total_sales / nullif(sum(total_sales::DECIMAL(38, 6)) OVER (), 0) AS sales_share
FROM dept_figures
