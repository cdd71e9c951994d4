-- Each user with each other user with whom they have exchanged messages both ways.
-- uses: contacts_symmetric
SELECT user_a AS user_id, user_b AS friend FROM contacts_symmetric WHERE sent > 0 AND received > 0 AND user_a != user_b
