-- uses: named_entries, entry_payloads
SELECT target, count(*) AS entries,
       count(DISTINCT if(unpadded_size = 0, payload, payload[:unpadded_size])) AS contents,
       min(entry_id) AS entry_id, arg_min(pack, entry_id) AS pack
FROM named_entries JOIN entry_payloads USING (entry_id)
WHERE target IS NOT NULL
GROUP BY target
HAVING contents > 1
