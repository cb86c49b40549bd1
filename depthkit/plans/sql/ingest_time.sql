-- Wall-clock date and time of each accepted fetch in New York, seconds precision.
-- include: accepted
SELECT fetch_id,
       strftime(fetched_at AT TIME ZONE 'America/New_York', '%Y-%m-%d') AS date,
       strftime(fetched_at AT TIME ZONE 'America/New_York', '%H:%M:%S') AS time
FROM accepted
