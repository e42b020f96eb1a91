SELECT source_column, level, source_column || '_' || level AS indicator, count(*) AS rows
FROM (
    UNPIVOT (SELECT available, host_response_time, host_is_superhost, host_has_profile_pic,
                    host_identity_verified, property_type, room_type, bed_type, instant_bookable,
                    cancellation_policy, require_guest_profile_picture,
                    require_guest_phone_verification FROM priced)
    ON available, host_response_time, host_is_superhost, host_has_profile_pic,
       host_identity_verified, property_type, room_type, bed_type, instant_bookable,
       cancellation_policy, require_guest_profile_picture, require_guest_phone_verification
    INTO NAME source_column VALUE level
)
WHERE level IS NOT NULL
GROUP BY source_column, level
