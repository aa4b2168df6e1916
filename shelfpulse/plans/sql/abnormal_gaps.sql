SELECT * FROM gaps WHERE gap_days <> 7
