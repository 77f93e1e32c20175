SELECT max(salary) AS top_lead_salary FROM employee JOIN project ON lead_id = emp_id
