WITH RECURSIVE trims(emp_id, weekly_hours, booked, cut) AS (
    SELECT emp_id, weekly_hours, list(hours), 0
    FROM work_assignment LEFT JOIN employee USING (emp_id)
    GROUP BY emp_id, weekly_hours
    UNION ALL
    SELECT emp_id, weekly_hours, [if(h > 0, h - 1, h) FOR h IN booked], cut + 1
    FROM trims
    WHERE list_sum(booked) > weekly_hours AND list_max(booked) > 0
)
SELECT emp_id, proj_id, if(hours > 0, greatest(hours - cut, 0), hours) AS hours
FROM work_assignment JOIN (SELECT emp_id, max(cut) AS cut FROM trims GROUP BY emp_id) USING (emp_id)
