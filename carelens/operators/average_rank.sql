-- Average rank of each distinct daily step count.
WITH c AS (SELECT steps, count(*) AS n FROM health_readings WHERE steps IS NOT NULL GROUP BY steps)
SELECT steps, n, CAST(sum(n) OVER (ORDER BY steps ROWS UNBOUNDED PRECEDING) - n AS DOUBLE) + (n + 1) / 2.0 AS avg_rank FROM c
