SELECT store, dept, format('S{}-D{} ({})', store, dept, quadrant) AS label FROM quadrants
