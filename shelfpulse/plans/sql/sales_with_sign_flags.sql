SELECT *, (weekly_sales < 0) IS TRUE AS is_negative, (weekly_sales = 0) IS TRUE AS is_zero FROM sales
