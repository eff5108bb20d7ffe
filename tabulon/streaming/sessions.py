"""Sessions of activity that grow, join and end while messages arrive.

State is kept per user and holds that user's sessions, not the messages, so a
message may come however late: it extends a session, joins two of them or opens
one of its own, and the reports it changes are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

Session = tuple[int, int, int]  # first and last second, messages
REPORTS = "user_id bigint, first bigint, last bigint, messages bigint, ended boolean"
STATE = "firsts array<bigint>, lasts array<bigint>, messages array<bigint>"


def add_to_sessions(known: Iterable[Session], times: Iterable[int], pause: int) -> list[Session]:
    """Sessions after messages at more times, in order; a pause of more than ``pause`` seconds parts them."""
    found: list[Session] = []
    for first, last, count in sorted([*known, *((t, t, 1) for t in times)]):
        if found and first <= found[-1][1] + pause:
            start, end, before = found[-1]
            found[-1] = start, max(end, last), before + count
        else:
            found.append((first, last, count))
    return found


def session_reports(pause: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """A state function that reports the sessions of a user that have changed.

    A session that a late message joins to an earlier one is reported with no
    messages, which withdraws it. The newest session is reported as ended once
    nothing has arrived for ``pause`` seconds; earlier ones have ended anyway.
    """
    def update(key: tuple[Any], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = list(zip(*state.get, strict=True)) if state.exists else []
        if state.hasTimedOut:
            changed = [(*known[-1], True)]
        else:
            sessions = add_to_sessions(known, (int(t) for batch in batches for t in batch["sent"]), pause)
            state.update(tuple(map(list, zip(*sessions, strict=True))))
            state.setTimeoutDuration(pause * 1000)
            before, starts = set(known[:-1]), {s[0] for s in sessions}
            changed = [(*s, s is not sessions[-1]) for s in sessions if s not in before]
            changed += [(first, last, 0, True) for first, last, _ in known if first not in starts]
        yield pd.DataFrame([(*key, *c) for c in changed], columns=["user_id", "first", "last", "messages", "ended"])

    return update


def live_sessions(messages: DataFrame, pause: int) -> DataFrame:
    """Changed sessions of a stream of ``user_id`` and ``sent`` (seconds), to be written in update mode."""
    return messages.groupBy("user_id").applyInPandasWithState(
        session_reports(pause), REPORTS, STATE, "update", GroupStateTimeout.ProcessingTimeTimeout)


def current_sessions(reports: DataFrame) -> DataFrame:
    """The newest report of every session that still stands, with times in UTC."""
    newest = reports.groupBy("user_id", "first").agg(
        F.max_by(F.struct("last", "messages", "ended"), "batch_id").alias("newest")).filter("newest.messages > 0")

    def time(seconds: str) -> F.Column:
        return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=F.col(seconds))

    return newest.select(
        "user_id", time("first").alias("session_start"), time("newest.last").alias("session_end"), "newest.messages",
        "newest.ended")
