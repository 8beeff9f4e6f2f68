-- uses: latest_slots, weapon_catalog
WITH best AS (
    SELECT account_id, slot, level // 25 * 25 AS level_band, item // 100 * 100 AS weapon_id,
           max(item % 100) AS upgrade
    FROM (SELECT account_id, slot, profile.level,
                 unnest(list_concat(detail.lefthand, detail.righthand)) AS item
          FROM latest_slots)
    WHERE level > 0 AND weapon_id NOT IN (110000, 4294967200)
    GROUP BY ALL
)
SELECT level_band, weapon_id,
       (row_number() OVER (PARTITION BY level_band ORDER BY count(*) DESC, weapon_id) - 1)::INT
           AS position,
       name_engus AS name, count(*) AS characters, avg(upgrade) AS mean_upgrade
FROM best LEFT JOIN weapon_catalog ON id = weapon_id
GROUP BY level_band, weapon_id, name_engus
QUALIFY position < 10
