SELECT proj_id, sum(hours)::BIGINT AS total_hours
FROM work_assignment
GROUP BY proj_id
HAVING sum(hours) > 35
