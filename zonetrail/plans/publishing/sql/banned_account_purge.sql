-- Each zone's events, registrations and recommended pairs, built anew with and without the banned accounts.
-- uses: event_feeds_unify, usable_zones
WITH banned AS (
    SELECT user_id
    FROM account_reviews
    WHERE verdict IN ('automated', 'human')
    GROUP BY user_id
    HAVING arg_max(verdict, (reviewed_on, review_id)) = 'automated'
),
nearest AS (
    SELECT p.lat, p.lon, zone_id
    FROM (SELECT DISTINCT lat, lon FROM event_feeds_unify WHERE lat IS NOT NULL) p, usable_zones z
    QUALIFY row_number() OVER (
        PARTITION BY p.lat, p.lon
        ORDER BY sin(radians(z.lat - p.lat) / 2) ^ 2
            + cos(radians(p.lat)) * cos(radians(z.lat)) * sin(radians(z.lng - p.lon) / 2) ^ 2, zone_id
    ) = 1
),
states AS (
    FROM (
        SELECT false AS purged, * FROM event_feeds_unify
        UNION ALL
        SELECT true, * FROM event_feeds_unify ANTI JOIN banned USING (user_id)
    )
    LEFT JOIN nearest USING (lat, lon)
    WHERE event_type IN ('message', 'reaction', 'subscription')
),
sent AS (
    FROM states WHERE event_type = 'message' AND user_id IS NOT NULL
),
firsts AS (
    FROM sent
    WHERE event_time IS NOT NULL AND lat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY purged, user_id ORDER BY event_time, message_id NULLS FIRST, zone_id) = 1
),
positions AS (
    FROM sent
    QUALIFY row_number() OVER (
        PARTITION BY purged, user_id
        ORDER BY event_time DESC NULLS LAST, message_id DESC NULLS LAST, lat DESC NULLS LAST, lon DESC
    ) = 1
),
members AS (
    SELECT DISTINCT purged, user_id, states.channel, positions.lat, positions.lon, positions.zone_id
    FROM states JOIN positions USING (purged, user_id)
    WHERE states.event_type = 'subscription'
),
pairs AS (
    FROM (
        SELECT DISTINCT purged, a.user_id AS low, b.user_id AS high, a.zone_id
        FROM members a JOIN members b USING (purged, channel)
        WHERE a.user_id < b.user_id AND 2 * 6371 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        )) < 1
    )
    ANTI JOIN (SELECT purged, least(user_id, message_to) AS low, greatest(user_id, message_to) AS high FROM sent)
    USING (purged, low, high)
)
SELECT
    zone_id,
    (SELECT count(*) FROM states s WHERE s.zone_id = z.zone_id AND NOT purged) AS events_before,
    (SELECT count(*) FROM states s WHERE s.zone_id = z.zone_id AND purged) AS events_after,
    (SELECT count(*) FROM firsts s WHERE s.zone_id = z.zone_id AND NOT purged) AS users_before,
    (SELECT count(*) FROM firsts s WHERE s.zone_id = z.zone_id AND purged) AS users_after,
    (SELECT count(*) FROM pairs s WHERE s.zone_id = z.zone_id AND NOT purged) AS pairs_before,
    (SELECT count(*) FROM pairs s WHERE s.zone_id = z.zone_id AND purged) AS pairs_after
FROM usable_zones z
