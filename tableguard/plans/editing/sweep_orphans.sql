SELECT 'work_assignment' AS table_name, count(*) AS rows_before,
       count(*) - count(p.proj_id) AS rows_deleted, count(p.proj_id) AS rows_after,
       count(DISTINCT c.proj_id) FILTER (p.proj_id IS NULL) AS missing_projects
FROM work_assignment c LEFT JOIN project p ON p.proj_id = c.proj_id
UNION ALL
SELECT 'dept_project', count(*), count(*) - count(p.proj_id), count(p.proj_id),
       count(DISTINCT c.proj_id) FILTER (p.proj_id IS NULL)
FROM dept_project c LEFT JOIN project p ON p.proj_id = c.proj_id
