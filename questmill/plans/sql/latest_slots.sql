-- uses: save_slots, account_summary
-- The slots of each account's latest save.
SELECT s.*, slot = shown_slot AS is_shown FROM save_slots s JOIN account_summary USING (upload_id)
