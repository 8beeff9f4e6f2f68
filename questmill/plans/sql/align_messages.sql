-- uses: effective_messages
SELECT file_name, id, tag, dlc,
       max(text) FILTER (lang = 'zhocn') AS text_zhocn,
       max(text) FILTER (lang = 'jpnjp') AS text_jpnjp,
       max(text) FILTER (lang = 'engus') AS text_engus
FROM effective_messages
WHERE lang IN ('zhocn', 'jpnjp', 'engus')
GROUP BY ALL
