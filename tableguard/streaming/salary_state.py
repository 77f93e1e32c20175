"""Keyed streaming state that tracks each employee's last accepted salary.

Salaries never decrease, so that salary is the maximum of the stored value and all valid calls. The
state therefore needs neither call order nor verdicts. It only gives each micro-batch the prior
state of the employees it references. The batch is then validated in the JVM, where a hot key can
be split.

State is keyed by shards of a few hundred employees, since Spark calls Python once per key.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, pmod, when, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tableguard.functions import cents
from tableguard.staffing.model import MONEY
from tableguard.staffing.procedures import invalid_salary_reason

EMPLOYEES_PER_SHARD = 256
# Represents a null salary or no call yet; compares lower than any other int64 value.
_NULL_SENTINEL = -(2**63)
_STATE_COLUMNS = ["emp_id", "cents", "seq"]


def standings(employees: DataFrame, calls: DataFrame, num_shards: int) -> DataFrame:
    """Emit ``emp_id`` and the pre-batch ``salary`` and ``last_seq`` for each employee in a batch.

    ``employees`` is a stream that delivers all employees in the first batch; unknown ids produce no
    row. A call at or before its employee's ``last_seq``, including any duplicate, leaves the state
    unchanged. ``num_shards`` must not change for the lifetime of the checkpoint.
    """

    def drop_dominated_calls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Drop calls followed by an equal or higher salary, to reduce the shuffle for hot keys."""
        for pdf in batches:
            pdf = pdf.sort_values("seq", ascending=False)
            running_max = pdf.groupby("emp_id")["cents"].cummax()
            yield pdf.assign(cents=running_max).drop_duplicates(["emp_id", "cents"])

    def update_state(
        _shard: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        state_array = np.frombuffer(state.get[0] if state.exists else b"", np.int64)
        prior = pd.DataFrame(
            state_array.reshape(-1, 3), columns=_STATE_COLUMNS
        ).set_index("emp_id")
        requested = prior[:0]
        for chunk in chunks:
            is_stored = chunk["stored"].to_numpy()
            pdf = chunk[_STATE_COLUMNS].set_index("emp_id")
            prior = pd.concat([prior, pdf[is_stored]])
            pdf = pdf[~is_stored]
            is_new = pdf["seq"] > prior["seq"].reindex(
                pdf.index, fill_value=_NULL_SENTINEL
            )
            pdf = pdf.assign(cents=np.where(is_new, pdf["cents"], _NULL_SENTINEL))
            requested = pd.concat([requested, pdf]).groupby("emp_id").max()
        updated = np.maximum(
            prior, requested.reindex(prior.index, fill_value=_NULL_SENTINEL)
        )
        state.update((updated.reset_index().to_numpy(np.int64).tobytes(),))
        yield prior[prior.index.isin(requested.index)].reset_index()

    def to_state_rows(
        df: DataFrame, salary: Column, seq: Column, is_stored: bool
    ) -> DataFrame:
        salary_cents = coalesce(cents(salary), lit(_NULL_SENTINEL))
        projected = df.dropna(subset=["emp_id"]).select(
            "emp_id", salary_cents, seq, lit(is_stored)
        )
        return projected.toDF(*_STATE_COLUMNS, "stored")

    call_rows = to_state_rows(
        calls, when(invalid_salary_reason().isNull(), col("salary")), col("seq"), False
    )
    prior_state = (
        to_state_rows(employees, col("salary"), lit(_NULL_SENTINEL), True)
        .union(call_rows.mapInPandas(drop_dominated_calls, call_rows.schema))
        .withColumn("shard", pmod(xxhash64("emp_id"), lit(num_shards)))
        .groupBy("shard")
        .applyInPandasWithState(
            update_state,
            outputStructType=call_rows.drop("stored").schema,
            stateStructType="standings binary",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    salary = nullif("cents", lit(_NULL_SENTINEL)).cast("decimal(19,0)") / 100
    return prior_state.select(
        "emp_id", salary.cast(MONEY).alias("salary"), expr("seq AS last_seq")
    )
