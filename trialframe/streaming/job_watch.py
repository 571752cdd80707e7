"""Outcomes of submission jobs from a stream of status answers, with a timer per batch.

A batch is decided as soon as an answer decides it, by the rules of
:func:`trialframe.operators.summaries.job_outcomes`. One that stays undecided times out by the clock, even if no
answer ever arrives again. Each batch gives one row. Its state is one number, and goes a while after the decision,
so that answers repeated in that time don't decide it again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trialframe.operators.summaries import TERMINAL_STATES

#: Seconds for which a decided batch is remembered.
REMEMBERED_SECONDS = 86_400
#: Least seconds to wait for further answers, so that old ones that are read late can all arrive.
GRACE_SECONDS = 10


def _decide(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, names: Sequence[str], timeout: int, grace: int) -> Iterator[pd.DataFrame]:
    limit = timeout * 1_000_000
    first, decided = state.get if state.exists else (None, False)
    if state.hasTimedOut:
        if decided:
            state.remove()
            return
        outcome = "TIMED_OUT", first + limit
    else:
        answers = pd.concat([b[["observed_us", "state"]] for b in batches])
        if decided:
            state.setTimeoutDuration(REMEMBERED_SECONDS * 1000)
            return
        earliest = int(answers["observed_us"].min())
        first = earliest if first is None else min(first, earliest)
        upper = answers["state"].str.upper()
        ended = upper.isin(TERMINAL_STATES)
        final = answers.assign(state=upper)[ended | (answers["observed_us"] >= first + limit)]
        if final.empty:
            state.update((first, False))
            left = (first + limit) // 1000 - state.getCurrentProcessingTimeMs()
            state.setTimeoutDuration(max(left, grace * 1000))
            return
        # At the same moment, a final state goes before a late answer.
        at = int(final["observed_us"].min())
        states = sorted(s for s in final[final["observed_us"] == at]["state"].dropna() if s in TERMINAL_STATES)
        outcome = states[0] if states else "TIMED_OUT", at
    state.update((first, True))
    state.setTimeoutDuration(REMEMBERED_SECONDS * 1000)
    yield pd.DataFrame([[*key, outcome[0], outcome[1], first]], columns=[*names, "final_state", "decided_us", "first_us"])


def watch_jobs(observations: DataFrame, timeout_seconds: int = 300, keys: Sequence[str] = ("study_key", "batch_id"),
               grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """One row per batch once it is decided: keys, final_state, decided_at, first_observed.

    ``observations`` is a stream with the keys, ``state`` and ``observed_at`` (UTC, never null). Write the result in append mode.
    """
    types = {f.name: f.dataType.simpleString() for f in observations.schema}
    named = ", ".join(f"`{k}` {types[k]}" for k in keys)
    micros = F.unix_micros(F.concat(F.col("observed_at").cast("timestamp_ntz").cast("string"), F.lit("Z")).cast("timestamp"))
    epoch = "timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, CAST({} AS decimal(18,0)) / 1000000BD)"
    decided = observations.select(*keys, "state", micros.alias("observed_us")).groupBy(*keys).applyInPandasWithState(
        partial(_decide, names=list(keys), timeout=timeout_seconds, grace=grace_seconds),
        f"{named}, final_state string, decided_us bigint, first_us bigint", "first_us bigint, decided boolean",
        "append", GroupStateTimeout.ProcessingTimeTimeout)
    return decided.select(*keys, "final_state", F.expr(epoch.format("decided_us")).alias("decided_at"),
                          F.expr(epoch.format("first_us")).alias("first_observed"))
