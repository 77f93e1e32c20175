"""Streaming jobs that process calls to the update procedures.

Batches must arrive in increasing ``seq`` ranges; order within a batch and late duplicates do not
matter. A new call that arrives after a later one has been processed is rejected as
``OUT_OF_ORDER``. Micro-batches are validated by the same code as the batch jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tableguard import reasons
from tableguard.functions import is_true
from tableguard.operators.joins import lookup_join, stack
from tableguard.plans.replaying import services
from tableguard.plans.stores import open_dest
from tableguard.sources.store import TableStore
from tableguard.staffing import errors
from tableguard.staffing.model import ALERT_SALARY, CALL_LOG, CATALOG, LIMITS, Limits
from tableguard.streaming import salary_state
from tableguard.streaming.runner import run_stream

INITIAL_SALARIES = "opening_salaries"
NEW_SALARIES = "new_salaries"


def stream_salary_guard(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    every: str | None = None,
    store_after_batches: int = 30,
) -> DataFrame:
    """Reject salary decreases in a stream, tracking each employee's last accepted salary.

    Salaries are loaded once into keyed state, so validating a batch reads no stored table. Each
    batch appends its verdicts and buffers its accepted calls in ``new_salaries``. The buffer is
    flushed to the affected ``employee`` partitions and to ``salary_alert`` every
    ``store_after_batches`` batches and at the end of the run. Ordering is enforced per employee.
    """
    store = open_dest(spark, source, dest, stream_salary_guard)
    service = services.SALARY_CUTS
    if INITIAL_SALARIES not in store.published:
        pending_salaries = store.or_empty(NEW_SALARIES, CALL_LOG)
        salaries = stack([store["employee"], pending_salaries]).groupBy("emp_id")
        salaries = salaries.agg(F.max("salary").alias("salary"))
        with store.new_version() as version:
            version.replace(NEW_SALARIES, pending_salaries)
            employee_count = (
                version.replace(INITIAL_SALARIES, salaries).result().count()
            )
            num_shards = employee_count // salary_state.EMPLOYEES_PER_SHARD + 1
            version.note(shards=num_shards, opened_after=store.mark(service.log.mark))
    # Calls processed before this stream started are in the initial salaries or were rejected.
    initial_seq = lit(store.notes["opened_after"]).cast("bigint")

    def process_batch(batch: DataFrame) -> None:
        prior_state = batch.where("seq IS NULL")
        new_calls = store.unseen(service.log.table, batch.dropna(subset=["seq"]), "seq")
        new_calls = lookup_join(
            new_calls[CALL_LOG.names].distinct(),
            prior_state.select("emp_id", "last_seq"),
            "emp_id",
        )
        is_late = is_true(col("seq") < greatest("last_seq", initial_seq))
        evaluated = service.judge({"employee": prior_state}, new_calls.where(~is_late))
        rejected = new_calls.where(is_late).withColumn(
            "reason", lit(reasons.OUT_OF_ORDER)
        )
        verdicts = errors.translate_reasons(stack([evaluated, rejected])).to(
            services.VERDICT_SCHEMA
        )
        with store.new_version() as version:
            version.append(
                NEW_SALARIES, service.log.record(version, verdicts).where("accepted")
            )
            version.note(unstored_batches=store.notes.get("unstored_batches", 0) + 1)
        if store.notes["unstored_batches"] >= store_after_batches:
            _store_new_salaries(store)

    calls = service.own_calls(store.stream("proc_call", ordered=True))
    state_stream = salary_state.standings(
        store.stream_whole(INITIAL_SALARIES),
        calls.where(~is_true(col("seq") <= initial_seq)),
        store.notes["shards"],
    )
    run_stream(
        stack([calls, state_stream]), store, "salary_state", process_batch, every
    )
    _store_new_salaries(store)
    return service.verdicts(store).select(
        "seq", "emp_id", "accepted", "reason", "salary_after"
    )


def stream_add_assignments(
    spark: SparkSession, source: str, dest: str | None = None, every: str | None = None
) -> DataFrame:
    """Add assignments from a stream, validating each call against those accepted before it.

    The three tables are partitioned by id. After the first batch, each batch reads only the
    partitions of the employees and projects it references, and rewrites only those it inserts into.
    """
    store = open_dest(spark, source, dest, stream_add_assignments)
    if unpartitioned := [
        name for name in ("employee", "project") if not store.layout(name)
    ]:
        with store.new_version() as version:
            for name in unpartitioned:
                version.partition(name, store[name], *CATALOG.keys[name])
    verdicts = _process_call_stream(store, "bookings", services.NEW_ASSIGNMENTS, every)
    return verdicts.select(
        "seq", "emp_id", "proj_id", "accepted", "reason", "code", "load_after"
    )


def stream_call_log(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    every: str | None = None,
    limits: Limits = LIMITS,
) -> DataFrame:
    """Process all six procedures in one stream, keeping tables, verdicts and alerts consistent."""
    store = open_dest(spark, source, dest, stream_call_log)
    service = services.all_procedures(limits)
    verdicts = _process_call_stream(
        store, "call_log", service, every, limits.alert_salary
    )
    return verdicts.select("seq", "proc_name", "accepted", "reason", "code", "message")


def _process_call_stream(
    store: TableStore,
    stream_name: str,
    service: services.CallService,
    every: str | None,
    alert_salary: int = ALERT_SALARY,
) -> DataFrame:
    calls = service.own_calls(store.stream("proc_call", ordered=True))
    run_stream(
        calls,
        store,
        stream_name,
        lambda batch: service.apply(store, batch, alert_salary),
        every,
    )
    return service.verdicts(store)


def _store_new_salaries(store: TableStore) -> None:
    accepted = store[NEW_SALARIES]
    if not accepted.isEmpty():
        with store.new_version() as version:
            services.SALARY_CUTS.write_effects(store, version, accepted, ALERT_SALARY)
            version.replace(NEW_SALARIES, accepted.limit(0))
            version.note(unstored_batches=0)
