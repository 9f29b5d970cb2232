WITH RECURSIVE finite AS (
    SELECT sensordescription, value FROM ${first_readings} WHERE isfinite(value)
), clipped AS (
    SELECT sensordescription, count(*) AS readings, count(*) AS kept, 0 AS rounds, min(value) AS lo,
           max(value) AS hi, avg(value) AS mean_value, stddev_pop(value) AS deviation
    FROM finite
    GROUP BY sensordescription
    UNION ALL
    SELECT sensordescription, readings, count(*), rounds + 1, min(value), max(value), avg(value),
           stddev_pop(value)
    FROM clipped JOIN finite USING (sensordescription)
    WHERE rounds < 20 AND value BETWEEN lo AND hi AND abs(value - mean_value) <= 3 * deviation
    GROUP BY sensordescription, readings, kept, rounds
    HAVING count(*) < kept
)
SELECT * EXCLUDE (deviation) FROM clipped
QUALIFY rounds = max(rounds) OVER (PARTITION BY sensordescription)
