-- Unbroken runs of at least seven risk days: stress of 6 or more with 3,000 steps or fewer.
WITH risky AS (
    SELECT user_id, date, avg(stress) AS stress, avg(steps) AS steps FROM stg_health_records
    WHERE user_id IS NOT NULL GROUP BY user_id, date HAVING avg(stress) >= 6 AND avg(steps) <= 3000
),
starts AS (
    SELECT *, lag(date) OVER (PARTITION BY user_id ORDER BY date) IS DISTINCT FROM date - 1 AS is_start FROM risky
),
numbered AS (SELECT *, sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY user_id ORDER BY date) AS episode FROM starts)
SELECT user_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days, avg(stress) AS avg_stress, avg(steps) AS avg_steps
FROM numbered GROUP BY user_id, episode HAVING count(*) >= 7
