-- Every row of the own and the partner's feed with its actor, time and valid position.
-- uses: typed_rows
SELECT
    'geo_events' AS source, event_type, message_id, user_id, message_to, content.event.reaction_type, channel,
    event_time, lat, lon, length(content.event.message)::INT AS body_length, load_date
FROM typed_rows
WHERE NOT is_new
UNION ALL
SELECT
    'partner_events', event_type, event.message_id,
    CASE event_type
        WHEN 'message' THEN event.message_from
        WHEN 'reaction' THEN event.reaction_from
        WHEN 'subscription' THEN event.user
    END,
    event.message_to, event.reaction_type, event.subscription_channel,
    CASE
        WHEN event_type = 'message' THEN coalesce(event.message_ts, event.datetime)
        WHEN event_type IN ('reaction', 'subscription') THEN event.datetime
    END,
    if(is_located, lat, NULL), if(is_located, lon, NULL), NULL, load_date
FROM (SELECT *, isfinite(lat + lon) AND abs(lat) <= 90 AND abs(lon) <= 180 AS is_located FROM partner_events)
