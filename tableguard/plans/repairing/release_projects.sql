SELECT proj_id, proj_name, if(released, NULL, lead_id) AS lead_id, released
FROM (SELECT *, count(lead_id) OVER (PARTITION BY lead_id) > 3 AS released FROM project)
