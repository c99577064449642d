-- All staff with a name, first day as text.
SELECT * REPLACE (strftime(employment_date, '%Y-%m-%d') AS employment_date) FROM employee WHERE fullname IS NOT NULL
