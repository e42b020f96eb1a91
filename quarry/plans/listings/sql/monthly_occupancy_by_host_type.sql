WITH per AS (
    SELECT year, month,
           count(*) FILTER (WHERE host_is_superhost = 'regular' AND available = 'booked') AS regular_booked,
           count(*) FILTER (WHERE host_is_superhost = 'regular' AND available = 'free') AS regular_free,
           count(*) FILTER (WHERE host_is_superhost = 'superhost' AND available = 'booked') AS superhost_booked,
           count(*) FILTER (WHERE host_is_superhost = 'superhost' AND available = 'free') AS superhost_free
    FROM days
    WHERE host_is_superhost IN ('regular', 'superhost') AND available IN ('booked', 'free')
      AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY year, month
)
SELECT *,
       CASE WHEN regular_booked + regular_free = 0 THEN NULL
            ELSE 100.0 * regular_booked / (regular_booked + regular_free) END AS regular_pct_booked,
       CASE WHEN superhost_booked + superhost_free = 0 THEN NULL
            ELSE 100.0 * superhost_booked / (superhost_booked + superhost_free) END AS superhost_pct_booked
FROM per
