WITH requests AS (
    SELECT topic, partition_id, from_offset, until_offset, count(*) AS n
    FROM offset_ranges WHERE from_offset < until_offset GROUP BY ALL
), flagged AS (
    SELECT *, coalesce(from_offset > max(until_offset) OVER (
        PARTITION BY topic, partition_id ORDER BY from_offset, until_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM requests
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY topic, partition_id ORDER BY from_offset, until_offset) AS island
    FROM flagged
)
SELECT topic, partition_id, min(from_offset) AS from_offset, max(until_offset) AS until_offset,
       sum(n)::BIGINT AS n_requests
FROM numbered
GROUP BY topic, partition_id, island
