-- Accounts whose reported age changes, with the first day at the oldest age.
WITH rows AS (SELECT user_id, date, age FROM health_readings WHERE user_id IS NOT NULL AND age IS NOT NULL),
ages AS (
    SELECT user_id, min(age) AS min_age, max(age) AS max_age, count(DISTINCT age) AS ages
    FROM rows GROUP BY user_id HAVING count(DISTINCT age) > 1
)
SELECT a.user_id, a.min_age, a.max_age, a.ages, min(r.date) AS first_date_at_max_age
FROM ages a JOIN rows r ON r.user_id = a.user_id AND r.age = a.max_age
GROUP BY a.user_id, a.min_age, a.max_age, a.ages
