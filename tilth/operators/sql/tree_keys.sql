SELECT nodename, hour_key, payload,
       CASE WHEN strftime(try_strptime(start, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S') = start
            THEN try_strptime(start, '%Y-%m-%dT%H:%M:%S') END AS hour_start
FROM (
    SELECT nodename, member.key AS hour_key, split_part(member.key, ' - ', 1) AS start,
           arg_max(coalesce(member.value::VARCHAR, 'null'), member.id) AS payload
    FROM (
        SELECT nodename, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
                              THEN body ELSE '{}' END AS body
        FROM stored_tree
    ) AS node, LATERAL json_each(node.body) AS member
    GROUP BY ALL
)
