-- Each statement's rows come from the state that the committed transactions before it left.
-- Transaction 1 can commit only when there is no annex, and so never changes anything.
WITH links AS (SELECT DISTINCT * FROM dept_project),
annex AS (
    SELECT dept_id, -dept_id AS id FROM links SEMI JOIN department USING (dept_id)
    GROUP BY dept_id HAVING count(*) > 3
),
founded AS (
    SELECT id, if(id IN (SELECT dept_id FROM department), 'DUPLICATE_KEY', NULL) AS reason FROM annex
),
hired AS (
    SELECT id, if(id IN (SELECT emp_id FROM employee), 'DUPLICATE_KEY', NULL) AS reason FROM annex
),
b1 AS (
    SELECT id, coalesce(hired.reason, if(founded.reason IS NULL, 'MISSING_PARENT', NULL)) AS reason
    FROM hired JOIN founded USING (id)
),
a2 AS (
    SELECT id, if(count(reason) OVER () = 0 AND id NOT IN (SELECT emp_id FROM employee),
                  'MISSING_PARENT', reason) AS reason
    FROM founded
),
a3 AS (
    SELECT id, if((SELECT count(reason) FROM a2) = 0, 'DUPLICATE_KEY', reason) AS reason FROM founded
),
d3 AS (SELECT DISTINCT emp_id AS id, 'NUMBER_TOO_WIDE' AS reason FROM employee WHERE salary > 5000),
third AS (SELECT count(reason) = 0 AS committed FROM (FROM a3 UNION ALL FROM hired UNION ALL FROM d3)),
a4 AS (SELECT id, if((FROM third), 'DUPLICATE_KEY', reason) AS reason FROM a3),
c4 AS (
    SELECT moved.*,
           CASE WHEN EXISTS (FROM links l WHERE l.dept_id = id AND l.proj_id = moved.proj_id)
                THEN 'DUPLICATE_KEY'
                WHEN id IN (SELECT dept_id FROM links) THEN 'DEPARTMENT_QUOTA' END AS reason
    FROM (SELECT * FROM links JOIN annex USING (dept_id)
          QUALIFY row_number() OVER (PARTITION BY dept_id ORDER BY proj_id DESC) <= 3) moved
),
fourth AS (
    SELECT count(reason) = 0 AS committed
    FROM (FROM a4 UNION ALL FROM hired UNION ALL SELECT id, reason FROM c4)
),
new_ids AS (SELECT id FROM annex WHERE (FROM third) OR (FROM fourth)),
handed AS (
    SELECT if((FROM fourth), coalesce(c4.id, l.dept_id), l.dept_id) AS dept_id, l.proj_id, home
    FROM links l
    LEFT JOIN c4 ON (c4.dept_id, c4.proj_id) = (l.dept_id, l.proj_id)
    LEFT JOIN project p ON p.proj_id = l.proj_id
    LEFT JOIN (SELECT emp_id, dept_id AS home FROM employee UNION SELECT id, id FROM new_ids) e
           ON e.emp_id = p.lead_id
),
e5 AS (
    SELECT dept_id, proj_id,
           CASE WHEN home IS NULL THEN 'NULL_KEY'
                WHEN count(*) OVER (PARTITION BY home, proj_id) > 1 THEN 'DUPLICATE_KEY'
                WHEN home NOT IN (SELECT dept_id FROM department UNION FROM new_ids)
                THEN 'MISSING_PARENT'
                WHEN count(*) OVER (PARTITION BY home) > 3 THEN 'DEPARTMENT_QUOTA' END AS reason
    FROM handed
),
judged(txn_no, place, stmt, emp_id, dept_id, proj_id, reason) AS (
    SELECT 1, 1, 'B', id, NULL::BIGINT, NULL::BIGINT, reason FROM b1
    UNION ALL SELECT 1, 2, 'A', NULL, id, NULL, reason FROM founded
    UNION ALL SELECT 2, 1, 'A', NULL, id, NULL, reason FROM a2
    UNION ALL SELECT 3, 1, 'A', NULL, id, NULL, reason FROM a3
    UNION ALL SELECT 3, 2, 'B', id, NULL, NULL, reason FROM hired
    UNION ALL SELECT 3, 3, 'D', id, NULL, NULL, reason FROM d3
    UNION ALL SELECT 4, 1, 'A', NULL, id, NULL, reason FROM a4
    UNION ALL SELECT 4, 2, 'B', id, NULL, NULL, reason FROM hired
    UNION ALL SELECT 4, 3, 'C', NULL, dept_id, proj_id, reason FROM c4
    UNION ALL SELECT 5, 1, 'E', NULL, dept_id, proj_id, reason FROM e5
    UNION ALL SELECT DISTINCT 6, 1, 'F', NULL, NULL, proj_id,
                     if(length(proj_name || '-archived') > 30, 'STRING_TOO_LONG', NULL)
              FROM project WHERE proj_name IS NOT NULL
)
SELECT txn_no, stmt, emp_id, dept_id, proj_id, reason, count(reason) OVER whole = 0 AS committed
FROM judged
WINDOW whole AS (PARTITION BY txn_no)
QUALIFY place <= coalesce(min(place) FILTER (reason IS NOT NULL) OVER whole, place)
