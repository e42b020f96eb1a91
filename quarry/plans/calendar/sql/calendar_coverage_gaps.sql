WITH span AS (SELECT max(date) AS last_day FROM calendar)
SELECT listing_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS days_present, CAST(365 - count(DISTINCT date) AS BIGINT) AS missing_days
FROM calendar, span
WHERE date >= last_day - 364 AND date <= last_day
GROUP BY listing_id
