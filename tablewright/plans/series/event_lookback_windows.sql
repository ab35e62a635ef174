-- Every run of twelve values in a user's series, with the event that follows.
WITH steps AS (
    SELECT user_id, event_id, value, row_number() OVER in_order - 12 AS sample_no, count(*) OVER (PARTITION BY user_id) AS n,
           list(value) OVER (in_order ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS lookback
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, event_id, value)
)
SELECT user_id, sample_no, lookback, event_id AS target_event_id, value AS target_value, value > lookback[12] AS rising
FROM steps WHERE sample_no BETWEEN 1 AND n - 13
