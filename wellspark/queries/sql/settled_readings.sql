SELECT * FROM readings WHERE date_time::DATE < DATE '2023-02-02' - 1
