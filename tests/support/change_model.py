"""Reference model that applies row changes to a copy of the tables and validates the result."""

from collections.abc import Iterator

from tests.support.state import (
    CASCADING_FOREIGN_KEYS,
    DEFERRED_FOREIGN_KEYS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    State,
    is_greater_than,
    get_first_matching_reason,
    group_rows_by,
    deduplicate_and_sort,
    get_primary_key,
    build_row_from_change,
)


def _apply_changes(state: State, changes: list[dict]) -> list[dict]:
    """Apply changes without validation and return the latest per key, with row values flattened."""
    latest_by_key = {}
    for change in changes:
        table = change["table_name"]
        if table in PRIMARY_KEYS and None not in (
            key := get_primary_key(table, change)
        ):
            latest_by_key[table, key] = change | build_row_from_change(change)
            if change["op"] == "delete":
                state[table].pop(key, None)
            else:
                state.put(table, build_row_from_change(change))
    return list(latest_by_key.values())


def _writes(changes: list[dict], table: str, column: str | None = None) -> list[dict]:
    """Return the non-delete changes to ``table``, optionally only those that set ``column``."""
    return [
        change
        for change in changes
        if change["table_name"] == table and change["op"] != "delete"
        if column is None
        or change["op"] == "insert"
        or column in (change["set_columns"] or [])
    ]


def _get_removed_keys(
    changes: list[dict], table: str, before: State, after: State
) -> set:
    keys = {
        get_primary_key(table, change)
        for change in changes
        if change["table_name"] == table
    }
    return {key[0] for key in keys if key in before[table] and key not in after[table]}


def _is_over_quota(state: State, changes: list[dict], column: str) -> bool:
    return any(
        len(state.where(row["table_name"], column, row[column])) > 3 for row in changes
    )


def _check_foreign_key(
    constraint: str, changes: list[dict], before: State, after: State
) -> str | None:
    table, column, parent = FOREIGN_KEYS[constraint]
    keys = (get_primary_key(table, row) for row in _writes(changes, table))
    written_rows = filter(None, map(after[table].get, keys))
    return get_first_matching_reason(
        MISSING_PARENT=any(after.dangles(constraint, row) for row in written_rows),
        STILL_REFERENCED=any(
            after.where(table, column, key)
            for key in _get_removed_keys(changes, parent, before, after)
        ),
    )


def _iter_isolated_scopes(
    database: dict, scope_column: str
) -> Iterator[tuple[int, list[dict], State, State]]:
    snapshot = State.of(database)
    for scope_id, changes in group_rows_by(
        deduplicate_and_sort(database["row_change"], "change_id"), scope_column
    ).items():
        yield scope_id, changes, snapshot, snapshot.copy()


def check_deferred_keys(database: dict) -> Iterator[dict]:
    for txn_id, changes, snapshot, state in _iter_isolated_scopes(database, "txn_id"):
        statements = group_rows_by(changes, "stmt_id")
        applied = []
        first_failures = {}
        for stmt_id, statement in statements.items():
            applied += _apply_changes(state, statement)
            for name in FOREIGN_KEYS:
                should_check = name not in DEFERRED_FOREIGN_KEYS or stmt_id == max(
                    statements
                )
                if should_check and _check_foreign_key(name, applied, snapshot, state):
                    first_failures.setdefault(name, stmt_id)
        for name, stmt_id in first_failures.items():
            violation = {
                "constraint_name": name,
                "is_deferred": name in DEFERRED_FOREIGN_KEYS,
                "stmt_id": stmt_id,
            }
            yield {"txn_id": txn_id, **violation}


def commit_or_rollback(database: dict) -> Iterator[dict]:
    for txn_id, changes, snapshot, state in _iter_isolated_scopes(database, "txn_id"):
        changes = _apply_changes(state, changes)
        employees, assignments = _writes(changes, "employee"), _writes(
            changes, "work_assignment"
        )
        fk_violations = {
            _check_foreign_key(name, changes, snapshot, state) for name in FOREIGN_KEYS
        }
        reason = get_first_matching_reason(
            CHECK_FAILED=any(
                is_greater_than(row["weekly_hours"], 35) for row in employees
            ),
            MISSING_PARENT="MISSING_PARENT" in fk_violations,
            STILL_REFERENCED="STILL_REFERENCED" in fk_violations,
            OVER_CAPACITY=any(
                state.overloaded(row["emp_id"]) for row in employees + assignments
            ),
            LEAD_QUOTA=_is_over_quota(state, _writes(changes, "project"), "lead_id"),
            DEPARTMENT_QUOTA=_is_over_quota(
                state, _writes(changes, "dept_project"), "dept_id"
            ),
        )
        yield {"txn_id": txn_id, "committed": reason is None, "reason": reason}


def _evaluate_aggregate_guards(state: State, changes: list[dict]) -> dict[str, bool]:
    """Return whether each capacity, quota and salary guard fails in the post-statement state."""
    assignments = _writes(changes, "work_assignment")
    assignments = [
        row for row in assignments if row["op"] != "insert" or row["hours"] is not None
    ]
    hours_writes, salary_writes = (
        _writes(changes, "employee", name) for name in ("weekly_hours", "salary")
    )
    return {
        "OVER_CAPACITY": any(state.overloaded(row["emp_id"]) for row in assignments),
        "CAPACITY_BELOW_LOAD": any(
            state.overloaded(row["emp_id"]) for row in hours_writes
        ),
        "LEAD_QUOTA": _is_over_quota(
            state, _writes(changes, "project", "lead_id"), "lead_id"
        ),
        "DEPARTMENT_QUOTA": _is_over_quota(
            state, _writes(changes, "dept_project"), "dept_id"
        ),
        "HEAD_OUTEARNED": any(
            map(state.outearned_heads, {row["dept_id"] for row in salary_writes})
        ),
    }


def enforce_change_rules(database: dict) -> Iterator[dict]:
    for stmt_id, changes, snapshot, state in _iter_isolated_scopes(database, "stmt_id"):
        changes = _apply_changes(state, changes)
        checks = _evaluate_aggregate_guards(state, changes) | {
            "SALARY_DECREASE": any(
                is_greater_than((row["old_row"] or {}).get("salary"), row["salary"])
                for row in _writes(changes, "employee", "salary")
            ),
            "HOURS_INCREASE": any(
                is_greater_than(
                    row["weekly_hours"], (row["old_row"] or {}).get("weekly_hours")
                )
                for row in _writes(changes, "employee", "weekly_hours")
            ),
            "STILL_REFERENCED": any(
                map(
                    state.has_role,
                    _get_removed_keys(changes, "employee", snapshot, state),
                )
            ),
        }
        for reason in [reason for reason, failed in checks.items() if failed] or [
            "ACCEPTED"
        ]:
            yield {"stmt_id": stmt_id, "reason": reason}


def _admit(
    database: dict,
    table: str,
    ops: tuple,
    owner_column: str,
    quota_reason: str,
    quota_code: int,
):
    state, verdicts = State.of(database), []
    fk_names = [name for name, (child, _, _) in FOREIGN_KEYS.items() if child == table]
    for change in deduplicate_and_sort(database["row_change"], "change_id"):
        if change["table_name"] != table or change["op"] not in ops:
            continue
        key_exists = get_primary_key(table, change) in state[table]
        if change["op"] == "delete":
            reason = get_first_matching_reason(NOT_FOUND=not key_exists)
        else:
            reason = get_first_matching_reason(
                NULL_KEY=None in get_primary_key(table, change),
                DUPLICATE_KEY=key_exists,
                MISSING_PARENT=any(state.dangles(name, change) for name in fk_names),
                **{
                    quota_reason: len(
                        state.where(table, owner_column, change[owner_column])
                    )
                    >= 3
                },
            )
        _apply_changes(state, [] if reason else [change])
        error_fields = {
            "reason": reason,
            "code": quota_code if reason == quota_reason else None,
        }
        verdicts.append(change | error_fields | {"accepted": reason is None})
    return verdicts, list(state[table].values())


def admit_projects(database: dict) -> tuple[list[dict], list[dict]]:
    return _admit(database, "project", ("insert",), "lead_id", "LEAD_QUOTA", -20008)


def admit_department_links(database: dict) -> tuple[list[dict], list[dict]]:
    ops = ("insert", "delete")
    return _admit(database, "dept_project", ops, "dept_id", "DEPARTMENT_QUOTA", -20009)


def admit_salary_changes(database: dict) -> tuple[list[dict], list[dict]]:
    state, verdicts = State.of(database), []
    for change in _writes(
        deduplicate_and_sort(database["row_change"], "change_id"), "employee", "salary"
    ):
        new = build_row_from_change(change)
        old = state.row("employee", change["emp_id"])
        pending_state = state.copy()
        pending_state.put("employee", (old or new) | {"salary": new["salary"]})
        reason = get_first_matching_reason(
            NULL_KEY=change["emp_id"] is None,
            DUPLICATE_KEY=change["op"] == "insert" and old,
            NOT_FOUND=change["op"] == "update" and not old,
            SALARY_DECREASE=old and is_greater_than(old["salary"], new["salary"]),
            HEAD_OUTEARNED=pending_state.below_staff_or_leads(change["emp_id"]),
        )
        state = state if reason else pending_state
        code = {"SALARY_DECREASE": -20001, "HEAD_OUTEARNED": -20010}.get(reason)
        salary_after = (state.row("employee", change["emp_id"]) or {}).get("salary")
        verdict = {
            "accepted": not reason,
            "reason": reason,
            "code": code,
            "salary_after": salary_after,
        }
        verdicts.append(change | verdict)
    return verdicts, list(state["employee"].values())


class TransactionModel:
    """Replays transactions serially. In streaming mode, only complete transactions are applied."""

    def __init__(self, database: dict, streaming: bool = False):
        self.state = State.of(database)
        self.verdicts = []
        self.alerts = []
        self._checks_widths = not streaming
        expected_counts = {
            row["txn_id"]: row["change_count"] for row in database["txn_end"]
        }
        change_log = deduplicate_and_sort(database["row_change"], "change_id")
        for txn_id, changes in group_rows_by(change_log, "txn_id").items():
            pending_state, alerts = self.state.copy(), []
            if streaming and expected_counts.get(txn_id) != len(changes):
                failure = None, "INCOMPLETE", None
            else:
                failure = next(self._failures(pending_state, changes, alerts), None)
            if failure is None:
                self.state, self.alerts = pending_state, self.alerts + alerts
            error_fields = zip(
                ("failed_stmt_id", "reason", "code"), failure or [None] * 3
            )
            self.verdicts.append(
                {"txn_id": txn_id, "committed": failure is None, **dict(error_fields)}
            )

    def _failures(
        self, state: State, changes: list[dict], alerts: list
    ) -> Iterator[tuple]:
        statements = group_rows_by(changes, "stmt_id")
        for stmt_id, statement in statements.items():
            reasons = set(map(self._malformed, statement))
            precedence = (
                "UNKNOWN_CHANGE",
                "NUMBER_TOO_WIDE",
                "STRING_TOO_LONG",
                "NULL_KEY",
            )
            yield from (
                (stmt_id, reason, None) for reason in precedence if reason in reasons
            )
        for stmt_id, statement in statements.items():
            statement = [change | build_row_from_change(change) for change in statement]
            applied, fk_violations = [], set()
            for change in statement:
                yield from (
                    (stmt_id, *error)
                    for *error, failed in self._row_faults(state, change)
                    if failed
                )
                applied.append(change | self._write(state, change))
            salary_writes = _writes(applied, "employee", "salary")
            alerts += [
                row for row in salary_writes if is_greater_than(row["salary"], 5000)
            ]
            for name in FOREIGN_KEYS:
                if name not in DEFERRED_FOREIGN_KEYS or stmt_id == max(statements):
                    unchecked_changes = (
                        changes if name in DEFERRED_FOREIGN_KEYS else statement
                    )
                    fk_violations |= self._key_faults(state, name, unchecked_changes)
            checks = self._statement_faults(state, applied, fk_violations)
            yield from ((stmt_id, *error) for *error, failed in checks if failed)

    def _malformed(self, change: dict) -> str | None:
        if change["table_name"] not in PRIMARY_KEYS or change["op"] not in (
            "insert",
            "update",
            "delete",
        ):
            return "UNKNOWN_CHANGE"
        table = change["table_name"]
        values = build_row_from_change(change).items() if self._checks_widths else ()
        row = {name: value for name, value in values if _writes([change], table, name)}
        return get_first_matching_reason(
            NUMBER_TOO_WIDE=any(
                abs(row.get(name) or 0) > 99 for name in ("weekly_hours", "hours")
            ),
            STRING_TOO_LONG=any(
                len(row[name] or "") > 30 for name in row if "name" in name
            ),
            NULL_KEY=None in get_primary_key(table, change),
        )

    @staticmethod
    def _row_faults(state: State, change: dict) -> Iterator[tuple]:
        old = state.row(
            change["table_name"], *get_primary_key(change["table_name"], change)
        )
        yield "DUPLICATE_KEY", None, change["op"] == "insert" and old
        yield "NOT_FOUND", None, change["op"] != "insert" and not old
        if old and _writes([change], "employee", "salary"):
            yield "SALARY_DECREASE", -20001, is_greater_than(
                old["salary"], change["salary"]
            )
        if old and _writes([change], "employee", "weekly_hours"):
            yield "HOURS_INCREASE", -20002, is_greater_than(
                change["weekly_hours"], old["weekly_hours"]
            )
        if (change["table_name"], change["op"]) == ("employee", "delete"):
            yield "STILL_REFERENCED", -20003, state.has_role(change["emp_id"])

    @staticmethod
    def _statement_faults(
        state: State, applied: list[dict], fk_violations: set
    ) -> Iterator[tuple]:
        def get_employees(rows: list[dict]) -> list[dict]:
            return list(
                filter(None, (state.row("employee", row["emp_id"]) for row in rows))
            )

        def any_overloaded(rows: list[dict]) -> bool:
            return any(state.overloaded(row["emp_id"]) for row in rows)

        hours_rows = get_employees(_writes(applied, "employee", "weekly_hours"))
        salary_rows = get_employees(_writes(applied, "employee", "salary"))
        inserts, updates = (
            [r for r in applied if r["op"] == op] for op in ("insert", "update")
        )
        new_assignments = [
            r for r in _writes(inserts, "work_assignment") if r["hours"] is not None
        ]
        lead_writes = _writes(applied, "project", "lead_id")
        new_links = _writes(inserts, "dept_project")
        yield "CHECK_FAILED", None, any(
            is_greater_than(row["weekly_hours"], 35) for row in hours_rows
        )
        yield from ((reason, None, True) for reason in sorted(fk_violations))
        yield "OVER_CAPACITY", -20005, any_overloaded(new_assignments)
        yield "OVER_CAPACITY", -20006, any_overloaded(
            _writes(updates, "work_assignment", "hours")
        )
        yield "CAPACITY_BELOW_LOAD", -20007, any_overloaded(hours_rows)
        yield "LEAD_QUOTA", -20008, _is_over_quota(state, lead_writes, "lead_id")
        yield "DEPARTMENT_QUOTA", -20009, _is_over_quota(state, new_links, "dept_id")
        outearned_heads = set().union(
            *map(state.outearned_heads, {row["dept_id"] for row in salary_rows})
        )
        is_broad_violation = len(outearned_heads) > 1 or any(
            state.below_staff_or_leads(row["emp_id"]) for row in salary_rows
        )
        yield "HEAD_OUTEARNED", (
            -20010 if is_broad_violation else -20009
        ), is_broad_violation or outearned_heads

    @staticmethod
    def _write(state: State, change: dict) -> dict:
        table = change["table_name"]
        key = get_primary_key(change["table_name"], change)
        if change["op"] != "delete":
            set_values = {
                name: change.get(name) for name in change["set_columns"] or []
            }
            state.put(
                table,
                change if change["op"] == "insert" else state[table][key] | set_values,
            )
            return state[table][key]
        for child, column, parent in map(FOREIGN_KEYS.get, CASCADING_FOREIGN_KEYS):
            for row in state.where(child, column, key[0]) if parent == table else []:
                del state[child][get_primary_key(child, row)]
        return state[table].pop(key)

    @staticmethod
    def _key_faults(state: State, constraint: str, changes: list[dict]) -> set[str]:
        table, column, parent = FOREIGN_KEYS[constraint]
        deletes = [
            row
            for row in changes
            if (row["table_name"], row["op"]) == (parent, "delete")
        ]
        child_writes = _writes(changes, table, column)
        written_rows = filter(
            None,
            (state.row(table, *get_primary_key(table, row)) for row in child_writes),
        )
        removed_keys = {get_primary_key(parent, row) for row in deletes} - state[
            parent
        ].keys()
        checks = {
            "MISSING_PARENT": any(
                state.dangles(constraint, row) for row in written_rows
            ),
            "STILL_REFERENCED": any(
                state.where(table, column, *key) for key in removed_keys
            ),
        }
        return {reason for reason, failed in checks.items() if failed}
