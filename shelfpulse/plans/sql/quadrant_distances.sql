SELECT store, dept, quadrant, distance FROM distances
