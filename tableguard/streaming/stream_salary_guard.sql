WITH RECURSIVE
calls AS (
    SELECT seq, c.emp_id, c.salary, e.salary AS stored_salary,
           CASE WHEN e.emp_id IS NULL THEN 'NOT_FOUND'
                WHEN abs(c.salary) >= 10000000000 THEN 'NUMBER_TOO_WIDE'
                WHEN c.salary IS NULL THEN 'CHECK_FAILED' END AS fault,
           row_number() OVER (PARTITION BY c.emp_id ORDER BY seq) AS n
    FROM (SELECT DISTINCT * FROM proc_call WHERE proc_name = 'set_salary') c
    LEFT JOIN employee e ON e.emp_id = c.emp_id
),
verdicts(emp_id, n, seq, reason, salary_after) AS (
    SELECT DISTINCT emp_id, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, stored_salary FROM calls
    UNION ALL
    SELECT c.emp_id, c.n, c.seq,
           coalesce(fault, if(c.salary < v.salary_after, 'SALARY_DECREASE', NULL)) AS refusal,
           if(refusal IS NULL, c.salary, v.salary_after)
    FROM verdicts v JOIN calls c ON c.emp_id IS NOT DISTINCT FROM v.emp_id AND c.n = v.n + 1
)
SELECT seq, emp_id, reason IS NULL AS accepted, reason, salary_after FROM verdicts WHERE n > 0
