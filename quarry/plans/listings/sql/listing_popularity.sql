SELECT id, neighbourhood_cleansed, property_type, room_type, cancellation_policy, accommodates,
       minimum_nights, host_response_rate, price, booked, free, booked_ratio
FROM popularity
