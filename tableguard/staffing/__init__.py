"""The staffing data model and its business rules, implemented as DataFrame functions.

A *head* is an employee referenced by a department's ``head_id``, and a *lead* is one referenced by
a project's ``lead_id``. A department's *members* are the employees with its ``dept_id``; its head
need not be a member. An employee's *load* is the total hours of their assignments, and their *week*
is their contracted ``weekly_hours``. A *link* makes a department responsible for a project.
"""
