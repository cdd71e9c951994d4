-- The groups of users that messages connect. Only a user without a lower contact can name one.
-- uses: message_users, contacts_symmetric
WITH RECURSIVE reached (user_id, origin) AS (
    SELECT user_id, user_id FROM message_users ANTI JOIN contacts_symmetric ON user_a = user_id AND user_b < user_id
    UNION
    SELECT user_b, origin FROM reached JOIN contacts_symmetric ON user_a = user_id AND user_b > origin
)
SELECT user_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY user_id
