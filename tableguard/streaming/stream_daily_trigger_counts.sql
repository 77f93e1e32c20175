SELECT changed_at::DATE AS change_date, count(*) AS change_count,
       count(*) FILTER (op = 'update' AND list_contains(set_columns, 'salary')
                        AND new_row.salary < old_row.salary) AS salary_decreases,
       count(*) FILTER (op = 'update' AND list_contains(set_columns, 'weekly_hours')
                        AND new_row.weekly_hours > old_row.weekly_hours) AS hours_increases,
       count(*) FILTER ((op = 'insert' OR (op = 'update' AND list_contains(set_columns, 'salary')))
                        AND new_row.salary > 5000) AS salary_alerts
FROM (SELECT DISTINCT * FROM row_change WHERE table_name = 'employee')
GROUP BY change_date
