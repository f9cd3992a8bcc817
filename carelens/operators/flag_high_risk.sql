-- High-risk flag recomputed from the rounded profile and occupancy.
SELECT user_id, age,
    coalesce(avg_stress >= 6 AND avg_steps <= 3000 AND avg_occupancy_rate_pct >= 70, false) AS is_high_risk
FROM gold_ltc_health_cross
