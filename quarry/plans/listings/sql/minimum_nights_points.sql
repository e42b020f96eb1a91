SELECT id, minimum_nights, booked_ratio FROM popularity WHERE minimum_nights < 100
