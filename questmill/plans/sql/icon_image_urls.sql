-- uses: icon_worklist
SELECT kind, icon_id, name,
       CASE WHEN page IS NULL THEN 'no_page' WHEN url IS NULL THEN 'no_image' ELSE 'found' END
           AS status,
       url AS image_url
FROM (
    SELECT w.*, decode(content) AS page, strpos(page, '<img alt="' || name || '.png"') AS start,
           if(start > 0,
              regexp_extract_all(string_split(page[start:], '/>')[1], 'https:[^ "]*')[-1],
              NULL) AS url
    FROM icon_worklist w LEFT JOIN stage_files ON path = 'wiki/' || name || '.html'
)
