-- uses: align_messages, effective_messages
SELECT file_name, lang, count(*) AS ids,
       count(*) FILTER (entry_no IS NULL) AS missing,
       count(entry_no) FILTER (text IS NULL OR text = '') AS blank,
       count(*) FILTER (text IN ('[ERROR]', 'DLC dummy')) AS placeholders,
       count(*) FILTER (text NOT IN ('', '[ERROR]', 'DLC dummy')) AS translated,
       count(*) FILTER (text NOT IN ('', '[ERROR]', 'DLC dummy') AND text = text_engus)
           AS same_as_english
FROM (SELECT *, unnest(['zhocn', 'jpnjp', 'engus']) AS lang FROM align_messages)
LEFT JOIN effective_messages USING (file_name, id, lang)
GROUP BY file_name, lang
