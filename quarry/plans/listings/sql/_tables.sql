-- Shared definitions of the days, priced and popularity tables.
WITH listing_rows AS (
    SELECT id,
           nullif(host_is_superhost, 'N/A') AS host_is_superhost,
           nullif(host_response_time, 'N/A') AS host_response_time,
           nullif(host_response_rate, 'N/A') AS host_response_rate,
           nullif(host_has_profile_pic, 'N/A') AS host_has_profile_pic,
           nullif(host_identity_verified, 'N/A') AS host_identity_verified,
           nullif(neighbourhood_cleansed, 'N/A') AS neighbourhood_cleansed,
           nullif(property_type, 'N/A') AS property_type,
           nullif(room_type, 'N/A') AS room_type,
           accommodates, bedrooms,
           nullif(bed_type, 'N/A') AS bed_type,
           nullif(weekly_price, 'N/A') AS weekly_price,
           nullif(cleaning_fee, 'N/A') AS cleaning_fee,
           nullif(extra_people, 'N/A') AS extra_people,
           minimum_nights, review_scores_rating,
           nullif(instant_bookable, 'N/A') AS instant_bookable,
           nullif(cancellation_policy, 'N/A') AS cancellation_policy,
           nullif(require_guest_profile_picture, 'N/A') AS require_guest_profile_picture,
           nullif(require_guest_phone_verification, 'N/A') AS require_guest_phone_verification
    FROM listings
),
days AS (
    SELECT c.listing_id,
           c.date,
           CASE c.available WHEN 't' THEN 'free' WHEN 'f' THEN 'booked' ELSE c.available END AS available,
           CAST(replace(replace(c.price, '$', ''), ',', '') AS DOUBLE) AS price,
           l.id,
           CASE l.host_is_superhost WHEN 't' THEN 'superhost' WHEN 'f' THEN 'regular'
                ELSE l.host_is_superhost END AS host_is_superhost,
           l.host_response_time,
           CAST(replace(l.host_response_rate, '%', '') AS DOUBLE) / 100 AS host_response_rate,
           l.host_has_profile_pic, l.host_identity_verified, l.neighbourhood_cleansed,
           l.property_type, l.room_type, l.accommodates, l.bedrooms, l.bed_type,
           CAST(replace(replace(l.weekly_price, '$', ''), ',', '') AS DOUBLE) AS weekly_price,
           CAST(replace(replace(l.cleaning_fee, '$', ''), ',', '') AS DOUBLE) AS cleaning_fee,
           CAST(replace(replace(l.extra_people, '$', ''), ',', '') AS DOUBLE) AS extra_people,
           l.minimum_nights, l.review_scores_rating, l.instant_bookable, l.cancellation_policy,
           l.require_guest_profile_picture, l.require_guest_phone_verification,
           CAST(year(c.date) AS INTEGER) AS year,
           CAST(month(c.date) AS INTEGER) AS month
    FROM calendar c LEFT JOIN listing_rows l ON c.listing_id = l.id
),
priced AS (
    SELECT * FROM days WHERE price IS NOT NULL AND date IS NOT NULL AND id IS NOT NULL
),
day_counts AS (
    SELECT listing_id,
           count(*) FILTER (WHERE CASE available WHEN 't' THEN 'free' WHEN 'f' THEN 'booked'
                                  ELSE available END = 'booked') AS booked,
           count(*) FILTER (WHERE CASE available WHEN 't' THEN 'free' WHEN 'f' THEN 'booked'
                                  ELSE available END = 'free') AS free
    FROM calendar GROUP BY listing_id
),
popularity AS (
    SELECT s.*, CAST(coalesce(d.booked, 0) AS BIGINT) AS booked,
           CAST(coalesce(d.free, 0) AS BIGINT) AS free,
           CASE WHEN coalesce(d.booked, 0) + coalesce(d.free, 0) = 0 THEN NULL
                ELSE coalesce(d.booked, 0) / (coalesce(d.booked, 0) + coalesce(d.free, 0)) END
               AS booked_ratio
    FROM (SELECT * REPLACE (
                 CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price,
                 CAST(replace(nullif(host_response_rate, 'N/A'), '%', '') AS DOUBLE) / 100
                     AS host_response_rate)
          FROM listings) s
    LEFT JOIN day_counts d ON s.id = d.listing_id
)
