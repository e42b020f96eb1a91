SELECT CAST(floor(review_scores_rating / 10) * 10 AS INTEGER) AS score_band, count(*) AS listings,
       avg(booked_ratio) AS mean_booked_ratio, avg(price) AS mean_price
FROM popularity WHERE review_scores_rating IS NOT NULL AND NOT isnan(review_scores_rating)
GROUP BY score_band
