WITH RECURSIVE pointers AS (
    SELECT id, nullif(arg_min_null(eventflag_id, row_no), id) AS target
    FROM entity_rows
    WHERE kind = 'boss'
    GROUP BY id
), walk(id, visited) AS (
    SELECT id, [id] FROM pointers
    UNION ALL
    SELECT w.id, list_append(w.visited, p.target)
    FROM walk w JOIN pointers p ON p.id = w.visited[-1]
    WHERE NOT list_contains(w.visited, p.target)
)
SELECT w.id,
       CASE WHEN p.id IS NULL THEN 'dangling' WHEN p.target IS NULL THEN 'resolved' ELSE 'cycle' END
           AS status,
       if(p.target IS NULL, visited[-1], NULL) AS final_id,
       if(p.target IS NULL, len(visited) - 1, NULL) AS hops
FROM (SELECT id, arg_max(visited, len(visited)) AS visited FROM walk GROUP BY id) w
LEFT JOIN pointers p ON p.id = visited[-1]
