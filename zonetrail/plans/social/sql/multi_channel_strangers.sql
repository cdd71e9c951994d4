-- Strangers with at least two channels in common.
-- uses: user_channels, contacts_symmetric
SELECT
    a.user_id AS user_left,
    b.user_id AS user_right,
    count(*) AS shared_channels,
    list_sort(list(a.channel)) AS channels
FROM user_channels a
JOIN user_channels b ON a.channel = b.channel AND a.user_id < b.user_id
ANTI JOIN contacts_symmetric ON user_a = a.user_id AND user_b = b.user_id
GROUP BY ALL
HAVING shared_channels >= 2
