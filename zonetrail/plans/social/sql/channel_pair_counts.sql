-- Each channel's pairs of subscribers: all, strangers, and strangers close by.
-- uses: user_channels, contacts_symmetric, pairs_within_km
SELECT
    a.channel,
    count(DISTINCT a.user_id) AS subscribers,
    count(b.user_id) AS all_pairs,
    count(b.user_id) FILTER (user_a IS NULL) AS noncontact_pairs,
    count(*) FILTER (NOT in_contact) AS nearby_pairs
FROM user_channels a
LEFT JOIN user_channels b ON a.channel = b.channel AND a.user_id < b.user_id
LEFT JOIN contacts_symmetric ON user_a = a.user_id AND user_b = b.user_id
LEFT JOIN pairs_within_km ON user_left = a.user_id AND user_right = b.user_id
GROUP BY a.channel
