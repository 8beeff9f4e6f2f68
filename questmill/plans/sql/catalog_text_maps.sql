-- uses: flag_entries, item_entries, flag_data_rows
SELECT kind, unnest(['zhocn', 'jpnjp', 'engus']) AS lang, text_map, id, unnest(texts) AS text
FROM (
    SELECT kind, 'name' AS text_map, id, [name_zhocn, name_jpnjp, name_engus] AS texts
    FROM flag_entries
    UNION ALL
    SELECT kind, 'name', id, [name_zhocn, name_jpnjp, name_engus] FROM item_entries
    UNION ALL
    SELECT kind, 'map_name', place_id,
           arg_max([mapname_zhocn, mapname_jpnjp, mapname_engus], row_no)
    FROM flag_data_rows
    WHERE place_id IS NOT NULL
    GROUP BY kind, place_id
)
