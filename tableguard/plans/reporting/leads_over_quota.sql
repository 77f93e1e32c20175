SELECT lead_id, count(*) AS project_count FROM project GROUP BY lead_id HAVING project_count > 3
