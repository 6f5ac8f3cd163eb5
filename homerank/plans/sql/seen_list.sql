-- The seen list: each parsed listing key with the time it was first marked.
SELECT ouId, min(marked_at) AS seen_at
FROM ({parsed_seen_ids}) AS parsed
GROUP BY ouId
