-- Daily snapshot fact: one row per cleaned row inside the calendar.
WITH {star}
SELECT * FROM fact
