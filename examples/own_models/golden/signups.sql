SELECT signup_date, count(*) AS signups
FROM users
WHERE signup_date IS NOT NULL
GROUP BY signup_date
