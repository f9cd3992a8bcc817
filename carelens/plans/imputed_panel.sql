-- One row per account and calendar day; a missing measure lies on the line between its nearest observed days.
WITH valid AS (
    SELECT * FROM health_readings
    WHERE user_id IS NOT NULL AND date BETWEEN DATE '2024-01-01' AND DATE '2024-03-30'
        AND (sleep_hrs IS NULL OR sleep_hrs BETWEEN 0 AND 24) AND (hrv IS NULL OR hrv >= 0)
),
observed AS (
    SELECT user_id, date, unnest([
        {'measure': 'sleep_hrs', 'v': avg(sleep_hrs)}, {'measure': 'hrv', 'v': avg(hrv)},
        {'measure': 'steps', 'v': avg(steps)}, {'measure': 'stress', 'v': avg(stress)}], recursive := true)
    FROM valid GROUP BY user_id, date
),
cells AS (
    SELECT user_id, CAST(d AS DATE) AS date, measure
    FROM (SELECT DISTINCT user_id FROM health_readings WHERE user_id IS NOT NULL)
    CROSS JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-30', INTERVAL 1 DAY) g(d)
    CROSS JOIN (VALUES ('sleep_hrs'), ('hrv'), ('steps'), ('stress')) m(measure)
),
before AS (
    SELECT c.user_id, c.date, c.measure, o.date AS d0, o.v AS v0
    FROM cells c ASOF LEFT JOIN (SELECT * FROM observed WHERE v IS NOT NULL) o
        ON c.user_id = o.user_id AND c.measure = o.measure AND c.date >= o.date
),
both_sides AS (
    SELECT b.*, o.date AS d1, o.v AS v1
    FROM before b ASOF LEFT JOIN (SELECT * FROM observed WHERE v IS NOT NULL) o
        ON b.user_id = o.user_id AND b.measure = o.measure AND b.date <= o.date
),
filled AS (
    SELECT user_id, date, measure, d0 IS DISTINCT FROM date AS gap,
        CASE WHEN d0 IS NULL THEN v1 WHEN d1 IS NULL OR d0 = d1 THEN v0
            ELSE v0 + (v1 - v0) * (date - d0) / (d1 - d0) END AS v
    FROM both_sides
),
labels AS (
    SELECT user_id, "group" AS user_group FROM valid WHERE "group" IS NOT NULL
    GROUP BY user_id, "group"
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, "group") = 1
)
SELECT f.user_id, f.date, any_value(l.user_group) AS user_group,
    max(v) FILTER (WHERE measure = 'sleep_hrs') AS sleep_hrs, max(v) FILTER (WHERE measure = 'hrv') AS hrv,
    max(v) FILTER (WHERE measure = 'steps') AS steps, max(v) FILTER (WHERE measure = 'stress') AS stress,
    bool_or(gap) FILTER (WHERE measure = 'sleep_hrs') AS is_imputed, CAST(count(*) FILTER (WHERE gap) AS INTEGER) AS missing_measures
FROM filled f LEFT JOIN labels l ON f.user_id = l.user_id
GROUP BY f.user_id, f.date
