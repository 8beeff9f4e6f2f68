-- uses: latest_slots
WITH fitted AS (
    SELECT *, regr_intercept(ln(level), ln(seconds_played)) OVER ()
              + regr_slope(ln(level), ln(seconds_played)) OVER () * ln(seconds_played) AS fit,
           count(DISTINCT seconds_played) OVER () >= 2 AS has_fit
    FROM (SELECT account_id, slot, profile.level, profile.seconds_played FROM latest_slots)
    WHERE level > 0 AND seconds_played > 0
)
SELECT account_id, slot, level, seconds_played, if(has_fit, exp(fit), NULL) AS expected_level,
       if(has_fit, ln(level) - fit > 3 * sqrt(avg((ln(level) - fit) ** 2) OVER ()), NULL)
           AS is_outlier
FROM fitted
