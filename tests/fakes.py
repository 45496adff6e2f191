"""Made-up models for the tests: deterministic, able to fail or stall, and counting their calls in
files (workers are separate processes). They say nothing about sentiment quality."""

from __future__ import annotations

import json
import os
import re
import sys
import threading
import time
import uuid

from pyspark import cloudpickle

_TAG = re.compile(r"\$([A-Z]{1,5})")


def calls_in(folder: str) -> list[str]:
    out = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as fh:
            out.extend(line.rstrip("\n") for line in fh)
    return out


def counting_scorer(folder: str, stall_on: str | None = None, fail_on: str | None = None):
    """A factory of a scoring model that logs each prompt's user text to ``folder``."""

    def factory():
        log = os.path.join(folder, f"{os.getpid()}-{uuid.uuid4().hex}")

        def model(prompt: str, **_):
            text = prompt.split("Input: ", 1)[-1].split("<|im_end|>", 1)[0]
            with open(log, "a") as fh:
                fh.write(text.replace("\n", " ") + "\n")
            if stall_on and text.endswith(stall_on):
                time.sleep(3)
            if fail_on and text.endswith(fail_on):
                raise RuntimeError("made-up failure")
            sigs = [{"ticker": t, "sentiment": 0.5, "reasoning": "r"} for t in dict.fromkeys(_TAG.findall(text))]
            return "<think>\nok\n</think>\n" + json.dumps(sigs)

        return model

    return factory


def batch_scorer(folder: str):
    """A factory of a model for many prompts at once, which hangs on p3, crashes on p12 and refuses p21."""

    def factory():
        log = os.path.join(folder, f"{os.getpid()}-{uuid.uuid4().hex}")

        def answer(prompt: str):
            if prompt == "p21":
                return ValueError("made-up refusal")
            if "marked" in prompt:
                return json.dumps({"signals": [], "error": "made-up unreadable answer"})
            return json.dumps([{"ticker": t, "sentiment": 0.5} for t in _TAG.findall(prompt.split("Input: ")[-1])])

        def model(prompts: list[str]) -> list:
            with open(log, "a") as fh:
                fh.write(" ".join(p.replace("\n", " ") for p in prompts) + "\n")
            if "p3" in prompts:
                time.sleep(5)
            if "p12" in prompts:
                raise RuntimeError("made-up crash")
            return [answer(p) for p in prompts]

        return model

    return factory


def spaced_teacher(folder: str):
    """A factory of a teacher that logs the time of each call."""

    def factory():
        log = os.path.join(folder, f"{os.getpid()}-{uuid.uuid4().hex}")

        def teacher(messages, temperature):
            with open(log, "a") as fh:
                fh.write(f"{time.monotonic()}\n")
            text = messages[-1]["content"]
            if "fail" in text:
                raise ConnectionError("made-up outage")
            return f"  [Augmented Text]\n{text}\n<think>t={temperature}</think>\n[]  "

        return teacher

    return factory


def hanging_teacher(folder: str):
    """A factory of a teacher that logs when it is asked which text, and never answers texts with "hang" in them."""

    def factory():
        log = os.path.join(folder, f"{os.getpid()}-{uuid.uuid4().hex}")

        def teacher(messages, temperature):
            text = messages[-1]["content"]
            with open(log, "a") as fh:
                fh.write(f"{time.monotonic()} {text}\n")
            if "hang" in text:
                threading.Event().wait()
            return f"[Augmented Text]\n{text}\n<think>t</think>[]"

        return teacher

    return factory


def endpoint():
    """A factory of a made-up scoring endpoint returning the analysis JSON."""

    def call(text: str) -> str:
        if "down" in text:
            raise ConnectionError("made-up outage")
        return json.dumps({"chain_of_thought": "c", "signals": [{"ticker": t, "sentiment": -0.25} for t in _TAG.findall(text)]})

    return call


cloudpickle.register_pickle_by_value(sys.modules[__name__])
