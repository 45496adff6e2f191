"""Running user-supplied models over DataFrames: scoring endpoints, student and teacher models, and
tokenizers.

Every job takes a *factory*: a picklable, argument-free callable that returns the model function.
The factory runs once per Python worker (cached by identity), calls go through Arrow batches in an
iterator pandas UDF, and a failing or slow call becomes a row with an error instead of a failed
task. The UDFs are nondeterministic, so Catalyst neither repeats nor reorders the calls; filter rows
before calling and write results out before branching, so every row is sent once.
"""

from __future__ import annotations

import concurrent.futures as cf
import hashlib
import threading
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

_LOADED: dict[str, object] = {}
_LOCK = threading.Lock()
#: When this worker process last called each teacher, over all of its tasks.
_LAST_CALL: dict[str, float] = {}


def _factory_key(factory: Callable[[], object]) -> str:
    """A stable key for a factory, computed where the job is defined and shipped with the UDF."""
    return hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()


def _load(key: str, factory: Callable[[], object]) -> object:
    """The model built by ``factory``, once per worker process."""
    with _LOCK:
        if key not in _LOADED:
            _LOADED[key] = factory()
        return _LOADED[key]


def _call(fn: Callable, arg: object, timeout: float | None) -> tuple[object, str | None, float]:
    """(result, error, seconds) of one call in a thread of its own; never raises.

    A call that outlasts its timeout is left behind in its thread, so it holds up no other call and, the
    thread being a daemon, not the worker's end either.
    """
    start, answer = time.monotonic(), []

    def run() -> None:
        try:
            answer.append((fn(arg), None))
        except Exception as exc:  # a failed call is data, not a task failure
            answer.append((None, f"{type(exc).__name__}: {exc}"))

    thread = threading.Thread(target=run, daemon=True)
    thread.start()
    thread.join(timeout)
    result, error = answer[0] if answer else (None, f"timeout after {timeout} s")
    return result, error, time.monotonic() - start


def _call_each(fn: Callable, args: list, timeout: float | None, concurrency: int) -> list[tuple[object, str | None, float]]:
    """What :func:`_call` gives, for each of ``args``, with up to ``concurrency`` calls at once.

    A thread makes one call after the other, as starting one takes longer than many a call. One whose call outlasts the
    timeout is left behind, and a new one takes its place.
    """
    answers, going, waiting, changed = {}, {}, iter(range(len(args))), threading.Condition()

    def work() -> None:
        while True:
            with changed:
                if (i := next(waiting, None)) is None:
                    return
                going[i] = time.monotonic()
            try:
                result, error = fn(args[i]), None
            except BaseException as exc:  # a failed call is data, and the thread has others to make
                result, error = None, f"{type(exc).__name__}: {exc}"
            with changed:
                if i not in going:
                    return
                answers[i] = result, error, time.monotonic() - going.pop(i)
                if len(answers) == len(args):
                    changed.notify()

    def begin(threads: int) -> None:
        for _ in range(threads):
            threading.Thread(target=work, daemon=True).start()

    begin(min(concurrency, len(args)))
    with changed:
        while len(answers) < len(args):
            oldest = min(going.values(), default=time.monotonic())
            changed.wait(None if timeout is None else max(0.0, oldest + timeout - time.monotonic()))
            late = [i for i, start in going.items() if timeout is not None and time.monotonic() - start >= timeout]
            for i in late:
                answers[i] = None, f"timeout after {timeout} s", time.monotonic() - going.pop(i)
            begin(len(late))
    return [answers[i] for i in range(len(args))]


SCORE_SCHEMA = "completion string, http_status int, latency_ms int, error string"


def completion_udf(factory: Callable[[], Callable[[str], str]], timeout: float | None = 10.0, concurrency: int = 1, **kwargs) -> Callable[[Column], Column]:
    """A column function prompt -> struct(completion, http_status, latency_ms, error).

    ``factory()`` returns ``fn(prompt, **kwargs) -> str``. A returned text is recorded as status 200;
    an exception or a timeout gives a null completion, a null status and the error. A task makes up to
    ``concurrency`` calls at once; more than one needs a function that may be called from several threads.
    """

    key = _factory_key(factory)

    @pandas_udf(SCORE_SCHEMA)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _load(key, factory)

        def row(answer: tuple) -> tuple:
            out, err, secs = answer
            ok = err is None and isinstance(out, str)
            return out if ok else None, 200 if ok else None, int(secs * 1000), None if ok else (err or "non-text reply")

        for prompts in batches:
            sent = [p for p in prompts if p is not None]
            answers = iter(_call_each(lambda p: model(p, **kwargs), sent, timeout, concurrency))
            rows = [(None, None, 0, "no prompt") if p is None else row(next(answers)) for p in prompts]
            yield pd.DataFrame(rows, columns=["completion", "http_status", "latency_ms", "error"])

    return run.asNondeterministic()


def batch_completion_udf(factory: Callable[[], Callable[[list[str]], list]], timeout: float | None = 60.0, batch_size: int = 32,
                         **kwargs) -> Callable[[Column], Column]:
    """Like :func:`completion_udf` for a model that takes many prompts at once.

    ``factory()`` returns ``fn(prompts, **kwargs)``, which gives one text or one exception for each prompt. Where a
    whole call fails or outlasts ``timeout``, its prompts are sent again in halves until the one to blame stands
    alone, so it costs no other prompt its answer. All other prompts are sent once.
    """

    key = _factory_key(factory)

    @pandas_udf(SCORE_SCHEMA)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _load(key, factory)

        def answers(prompts: list[str]) -> list[tuple]:
            out, err, secs = _call(lambda p: list(model(p, **kwargs)), prompts, timeout)
            took = int(secs * 1000)
            if err is None and len(out) != len(prompts):
                err = f"{len(out)} answers to {len(prompts)} prompts"
            if err is None:
                return [(a, 200, took, None) if isinstance(a, str) else (None, None, took, f"{type(a).__name__}: {a}") for a in out]
            if len(prompts) == 1:
                return [(None, None, took, err)]
            half = len(prompts) // 2
            return answers(prompts[:half]) + answers(prompts[half:])

        for prompts in batches:
            sent = list(prompts)
            rows = [row for i in range(0, len(sent), batch_size) for row in answers(sent[i:i + batch_size])]
            yield pd.DataFrame(rows, columns=["completion", "http_status", "latency_ms", "error"]).astype({"http_status": "Int32"})

    return run.asNondeterministic()


def generate_completions(df: DataFrame, factory, prompt: str = "prompt", timeout: float | None = None, **kwargs) -> DataFrame:
    """Add ``completion`` and ``error`` from the model over ``prompt`` (one call per row)."""
    res = completion_udf(factory, timeout, **kwargs)(F.col(prompt))
    return df.withColumn("_gen", res).select("*", "_gen.completion", "_gen.error").drop("_gen")


REPLY_SCHEMA = "reply string, error string, requested_ts timestamp"


def teacher_udf(factory: Callable[[], Callable[[list, float], str]], temperature: float, min_interval: float = 0.1,
                timeout: float | None = 600.0, concurrency: int = 1) -> Callable[[Column], Column]:
    """A column function messages -> struct(reply, error, requested_ts), calling ``factory()`` as
    ``fn(messages, temperature)`` with calls from one worker at least ``min_interval`` seconds apart.
    The reply is stripped of outer white space; a failure or a timeout gives a null reply and the error. A task
    has up to ``concurrency`` calls open at once, which needs a teacher that may be called from several threads."""

    key = _factory_key(factory)

    @pandas_udf(REPLY_SCHEMA)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        teacher, turn = _load(key, factory), threading.Lock()

        def ask(messages) -> tuple:
            with turn:
                time.sleep(max(0.0, _LAST_CALL.get(key, -min_interval) + min_interval - time.monotonic()))
                _LAST_CALL[key] = time.monotonic()
            sent = pd.Timestamp.now(tz="UTC")
            plain = [{"role": m["role"], "content": m["content"]} for m in messages]
            out, error, _ = _call(lambda p: teacher(p, temperature), plain, timeout)
            good = error is None and isinstance(out, str)
            return out.strip() if good else None, None if good else error or "non-text reply", sent

        with cf.ThreadPoolExecutor(max_workers=concurrency) as pool:
            for messages in batches:
                yield pd.DataFrame(list(pool.map(ask, messages)), columns=["reply", "error", "requested_ts"])

    return run.asNondeterministic()


def ask_teacher(requests: DataFrame, factory, temperature: float, calls_per_second: float, tasks: int, timeout: float | None, concurrency: int = 1) -> DataFrame:
    """``requests`` (``text_id``, ``messages``) with ``_r``, the teacher's answer (:func:`teacher_udf`).

    The whole job's ``calls_per_second`` are dealt out evenly to its ``tasks``. At most so many run at once, so
    together they stay under the limit, whichever worker has which task.
    """
    call = teacher_udf(factory, temperature, tasks / calls_per_second, timeout, concurrency)
    return requests.repartition(tasks, "text_id").withColumn("_r", call(F.col("messages")))


def token_count_udf(factory: Callable[[], Callable[[str], int]]) -> Callable[[Column], Column]:
    """A column function text -> token count with the tokenizer ``factory()`` (loaded once per worker)."""

    key = _factory_key(factory)

    @pandas_udf("bigint")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _load(key, factory)
        for texts in batches:
            yield texts.map(lambda t: None if t is None else int(count(t))).astype("Int64")

    return run


def endpoint_answer(completion: Column) -> Column:
    """The part to read of an endpoint's JSON body: its ``signals``, or its ``error`` as a text that parses as a
    format error. Null for a text that is no such body."""
    body = F.try_parse_json(completion)
    error = F.concat(F.lit("error: "), F.try_variant_get(body, "$.error", "string"))
    return F.coalesce(error, F.to_json(F.try_variant_get(body, "$.signals", "variant")))


def score_remote(posts: DataFrame, client_factory, text: str = "text", timeout: float | None = 10.0) -> DataFrame:
    """Send each post's text to an existing scoring endpoint, once and without retries.

    ``client_factory()`` returns ``fn(text) -> str``: the endpoint's JSON body on success, raising on
    any failure (connection error, non-success status). The body's ``signals`` array (or a flat
    signal object) becomes ``completion`` for :func:`signalforge.operators.completions.parse_completions`;
    a body with an ``error`` reports an unreadable answer and becomes a format error; a failure or a
    timeout is a backend failure.
    """
    res = completion_udf(client_factory, timeout)(F.col(text))
    answer = F.coalesce(endpoint_answer(F.col("_call.completion")), F.to_json(F.try_parse_json(F.col("_call.completion"))))
    return posts.withColumn("_call", res).select(
        "*",
        F.when(F.col("_call.http_status") == 200, answer).alias("completion"),
        F.col("_call.http_status").alias("http_status"),
        F.col("_call.error").alias("call_error"),
    ).drop("_call")
