SELECT review_scores_rating, count(DISTINCT listing_id) AS listings
FROM priced WHERE review_scores_rating IS NOT NULL GROUP BY review_scores_rating
