-- uses: slot_steps, waypoint_catalog
SELECT previous_detail.last_waypoint_id AS waypoint_id, name_engus AS name,
       sum(detail.deaths - previous_detail.deaths)::BIGINT AS deaths, count(*) AS intervals,
       count(DISTINCT account_id) AS accounts
FROM slot_steps LEFT JOIN waypoint_catalog ON id = previous_detail.last_waypoint_id
WHERE profile.name = previous_profile.name AND detail.deaths > previous_detail.deaths
  AND previous_detail.last_waypoint_id IS NOT NULL
GROUP BY ALL
