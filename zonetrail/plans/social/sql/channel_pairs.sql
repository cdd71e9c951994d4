-- Each channel's subscribers who are within a kilometre of each other.
-- uses: pairs_within_km, user_channels
SELECT a.channel, user_left, user_right, distance_km
FROM pairs_within_km
JOIN user_channels a ON a.user_id = user_left
JOIN user_channels b ON b.user_id = user_right AND b.channel = a.channel
