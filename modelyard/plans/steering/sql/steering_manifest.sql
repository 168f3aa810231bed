SELECT line_no, if(route = 3, 'valid', 'train') AS role, 'drive_' || drive_id || '/' || filename AS path, angle,
       path || ' ' || printf('%.10f', angle) AS line
FROM drive_log WHERE route BETWEEN 1 AND 6 AND isfinite(angle) AND starts_with(filename, 'center')
