-- The pairs of users within a kilometre, and whether they are in contact.
-- uses: close_pair_states, contacts_symmetric
SELECT user_left, user_right, distance_km, zone_id, user_a IS NOT NULL AS in_contact
FROM close_pair_states
LEFT JOIN contacts_symmetric ON user_a = user_left AND user_b = user_right
WHERE NOT with_new
