-- Every raw row with its actor, time and valid position; is_new marks the new delivery.
WITH delivered AS (
    SELECT *, false AS is_new FROM geo_events
    UNION ALL
    SELECT *, true FROM geo_events_new
),
texts AS (
    SELECT event.message_ts AS text FROM delivered UNION SELECT event.datetime FROM delivered
),
instants AS (
    SELECT text, try_cast(trim(text) || if(regexp_matches(text, ':.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ) AS instant
    FROM texts
    WHERE regexp_full_match(trim(text), '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
)
SELECT
    is_new,
    event_type,
    event_type IN ('message', 'reaction', 'subscription') AS is_event,
    event.message_id,
    CASE event_type
        WHEN 'message' THEN event.message_from
        WHEN 'reaction' THEN event.reaction_from
        WHEN 'subscription' THEN event.user
    END AS user_id,
    event.message_to,
    event.subscription_channel AS channel,
    timezone('UTC', if(event_type = 'message', sent.instant, NULL)) AS own_time,
    coalesce(own_time, timezone('UTC', if(is_event, seen.instant, NULL))) AS event_time,
    if(abs(d.lat) <= 90 AND abs(d.lon) <= 180, d.lat, NULL) AS lat,
    if(abs(d.lat) <= 90 AND abs(d.lon) <= 180, d.lon, NULL) AS lon,
    load_date,
    {'type': event_type, 'lat': d.lat, 'lon': d.lon, 'event': event} AS content
FROM delivered d
LEFT JOIN instants sent ON sent.text = event.message_ts
LEFT JOIN instants seen ON seen.text = event.datetime
