SELECT * FROM high_impact
