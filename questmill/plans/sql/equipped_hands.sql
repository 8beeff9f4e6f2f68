-- uses: latest_slots
SELECT account_id, slot,
       [item // 100 * 100 FOR item IN list_concat(detail.righthand, detail.arrows)] AS right_bar,
       [item // 100 * 100 FOR item IN list_concat(detail.lefthand, detail.bolts)] AS left_bar
FROM latest_slots
WHERE is_shown
