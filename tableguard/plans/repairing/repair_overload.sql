WITH RECURSIVE
trimmed AS (
    SELECT emp_id, proj_id, hours AS old_hours, weekly_hours,
           hours - if(sum(hours) OVER (PARTITION BY emp_id) > weekly_hours, 1, 0) AS hours
    FROM work_assignment LEFT JOIN employee USING (emp_id)
),
extended AS (
    SELECT * REPLACE (
        weekly_hours + if(sum(hours) OVER (PARTITION BY emp_id) > weekly_hours, 1, 0)
        AS weekly_hours
    )
    FROM trimmed
),
trimmed_again AS (
    SELECT * REPLACE (
        hours - if(sum(hours) OVER (PARTITION BY emp_id) > weekly_hours, 1, 0) AS hours
    )
    FROM extended
),
trims(emp_id, weekly_hours, booked, cut) AS (
    SELECT emp_id, weekly_hours, list(hours), 0 FROM trimmed_again GROUP BY emp_id, weekly_hours
    UNION ALL
    SELECT emp_id, weekly_hours, [if(h > 0, h - 1, h) FOR h IN booked], cut + 1
    FROM trims
    WHERE list_sum(booked) > weekly_hours AND list_max(booked) > 0
)
SELECT emp_id, proj_id, old_hours, if(hours > 0, greatest(hours - cut, 0), hours) AS hours,
       weekly_hours
FROM trimmed_again JOIN (SELECT emp_id, max(cut) AS cut FROM trims GROUP BY emp_id) USING (emp_id)
