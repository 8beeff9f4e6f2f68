-- uses: align_messages
SELECT 'any_language' AS search_name, * FROM align_messages
WHERE list_bool_or([regexp_matches(t, 'Lantern|salt (moth|oath)|霜月')
                    FOR t IN [text_zhocn, text_jpnjp, text_engus]])
UNION ALL
SELECT 'one_language', * FROM align_messages WHERE regexp_matches(text_jpnjp, '^[A-Z][a-z]+''s ')
UNION ALL
SELECT 'by_id', * FROM align_messages WHERE id = 1000
