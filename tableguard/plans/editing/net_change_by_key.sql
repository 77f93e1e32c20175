SELECT stmt_id, emp_id, count(*) AS change_count,
       sum(coalesce(new_row.hours, 0)::BIGINT - coalesce(old_row.hours, 0))::BIGINT AS net_hours
FROM (SELECT DISTINCT * FROM row_change WHERE table_name = 'work_assignment')
GROUP BY stmt_id, emp_id
