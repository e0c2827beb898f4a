SELECT day::DATE AS date_day
FROM generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY) AS days(day)
