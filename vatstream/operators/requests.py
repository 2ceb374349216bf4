"""Call a predictor that may fail or never answer, with a time limit on every request.

Requests run side by side in threads of a helper process, one for each Python worker. A thread
that waits for an answer can't be stopped, but a process can: once a request has run out of
time and no other is under way, the helper is ended and the next request gets a new one. So
requests that hang hold neither the job nor its memory, and others keep their answers.
"""

from __future__ import annotations

import multiprocessing
import os
import threading
import time
from collections.abc import Callable, Sequence
from multiprocessing.connection import Connection

import numpy as np

OK, FAILED, TIMEOUT = "ok", "failed", "timeout"

Predictor = Callable[[np.ndarray], np.ndarray]


def _answer_requests(make_predictor: Callable[[], Predictor], requests: Connection, caller: Connection) -> None:
    """The helper process: answer each request in a thread of its own until the caller is gone."""
    caller.close()
    made: list[Predictor] = []
    making, sending = threading.Lock(), threading.Lock()

    def answer(number: int, rows: np.ndarray) -> None:
        try:
            with making:
                if not made:
                    made.append(make_predictor())
            found = np.asarray(made[0](rows), dtype=np.float64).reshape(-1)
            outcome = found if len(found) == len(rows) else None
        except Exception:
            outcome = None
        with sending:
            requests.send((number, outcome))

    try:
        while True:
            threading.Thread(target=answer, args=requests.recv(), daemon=True).start()
    except (EOFError, OSError):
        os._exit(0)


class TimedPredictor:
    """A predictor whose requests each have `time_limit` seconds, up to `at_once` side by side."""

    def __init__(self, make_predictor: Callable[[], Predictor], time_limit: float, at_once: int) -> None:
        self.make_predictor = make_predictor
        self.time_limit = time_limit
        self.at_once = at_once
        self._process = self._connection = None

    def _start(self) -> None:
        context = multiprocessing.get_context("fork")
        self._connection, theirs = context.Pipe()
        self._process = context.Process(target=_answer_requests, args=(self.make_predictor, theirs, self._connection),
                                        daemon=True)
        self._process.start()
        theirs.close()

    def close(self) -> None:
        if self._process is not None:
            self._connection.close()
            self._process.kill()
            self._process.join()
            self._process = None

    def __enter__(self) -> TimedPredictor:
        return self

    def __exit__(self, *exc: object) -> None:
        self.close()

    def ask(self, requests: Sequence[np.ndarray]) -> list[tuple[str, np.ndarray | None]]:
        """Each request's outcome and answer. A request's time starts when it is sent."""
        results: list[tuple[str, np.ndarray | None]] = [(FAILED, None)] * len(requests)
        sent, until, late = 0, {}, False
        if requests and self._process is None:
            self._start()
        try:
            while until or sent < len(requests):
                while sent < len(requests) and len(until) < self.at_once:
                    until[sent] = time.monotonic() + self.time_limit
                    self._connection.send((sent, requests[sent]))
                    sent += 1
                first = next(iter(until))  # all have the same limit, so the oldest ends first
                if self._connection.poll(max(0.0, until[first] - time.monotonic())):
                    number, answer = self._connection.recv()
                    if until.pop(number, None) is not None and answer is not None:
                        results[number] = (OK, answer)
                else:
                    del until[first]
                    results[first], late = (TIMEOUT, None), True
        except (EOFError, OSError):  # the helper died; what it hadn't answered has failed
            late = True
        if late:
            self.close()
        return results


def ask_in_parts(predictor: TimedPredictor, rows: np.ndarray, batch_size: int) -> tuple[np.ndarray, np.ndarray]:
    """The answer (NaN without one) and outcome of every row, sent `batch_size` rows at a time.

    Of a request without an answer both halves are sent again, down to single rows, so only the
    rows concerned stay without one.
    """
    answers, outcomes = np.full(len(rows), np.nan), np.full(len(rows), OK, dtype=object)
    open_ = [np.arange(a, min(a + batch_size, len(rows))) for a in range(0, len(rows), batch_size)]
    while open_:
        again = []
        for part, (outcome, answer) in zip(open_, predictor.ask([rows[part] for part in open_])):
            if outcome == OK:
                answers[part] = answer
            elif len(part) > 1:
                again += np.array_split(part, 2)
            else:
                outcomes[part] = outcome
        open_ = again
    outcomes[(outcomes == OK) & np.isnan(answers)] = FAILED
    return answers, outcomes
