"""Parallel transaction replay that matches serial execution under all rules.

Given the set of committed transactions, the state at any log position is a running aggregate over
the changes, so all transactions can be validated in parallel. ``replay`` uses fixed-point
iteration: it assumes that all commit, validates them, feeds the verdicts into the next iteration,
and stops when no verdict changes. A verdict depends only on earlier ones, so the fixed point
equals the serial result. Once few verdicts change, an iteration recomputes only the rows and
parents that they can affect.

- ``script`` precomputes the iteration-invariant inputs: the order and the assigned values.
- ``cascades`` expands parent deletes into deletes of their child rows.
- ``history`` computes the before and after image of each row for each change.
- ``limits`` defines which limits are checked and when.
- ``checks`` maintains running counts per parent row and detects violations.
- ``pay_checks`` compares the salaries of heads with those of their peers, staff and the leads.
- ``chains`` speeds up convergence on long chains of dependent verdicts.
"""
