-- uses: slot_steps
SELECT account_id, version, slot, previous_version,
       greatest(previous_profile.seconds_played - profile.seconds_played, 0) AS seconds_lost,
       coalesce(CASE WHEN shared > 0 THEN bit_count(
           previous_detail.event_flags[:shared]::BIT & ~(detail.event_flags[:shared]::BIT)) END, 0)
           AS flags_lost
FROM (
    SELECT *, least(octet_length(detail.event_flags), octet_length(previous_detail.event_flags))
        AS shared
    FROM slot_steps
)
WHERE seconds_lost > 0 OR flags_lost > 0
