-- Each user's ten best candidates.
-- uses: recommendation_states
SELECT
    user_id,
    row_number() OVER (
        PARTITION BY user_id ORDER BY shared_channels DESC, distance_km, candidate_id
    )::INT AS suggestion_rank,
    candidate_id,
    shared_channels,
    distance_km
FROM (
    SELECT *, unnest([user_left, user_right]) AS user_id, unnest([user_right, user_left]) AS candidate_id
    FROM recommendation_states
    WHERE NOT with_new
)
QUALIFY suggestion_rank <= 10
