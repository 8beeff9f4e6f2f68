-- uses: save_history, save_slots
-- The slots that two consecutive saves of the history both have.
SELECT later.*, earlier.version AS previous_version, earlier.profile AS previous_profile,
       earlier.detail AS previous_detail
FROM save_history h
JOIN save_slots later ON later.upload_id = h.upload_id
JOIN save_slots earlier ON earlier.upload_id = h.previous_upload_id AND earlier.slot = later.slot
