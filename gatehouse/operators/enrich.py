"""Per-value model calls as Spark jobs: each distinct input is sent once.

The model is a caller-supplied function (prompt or payload text -> answer
text), so production passes an HTTP client and tests pass a deterministic
stub.  Calls run in Arrow batches inside ``mapInPandas`` on the executors;
inputs are de-duplicated by a shuffle first, so a value repeated across
the table costs one call.  A call that keeps failing yields null.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.tables import materialize

ATTEMPTS = 5


def call_with_retries(fn: Callable[[str], str], value: str, attempts: int = ATTEMPTS, first_delay: float = 1.0,
                      sleep=time.sleep) -> str | None:
    """``fn(value)``, retried with doubling delay; None after ``attempts`` failures."""
    delay = first_delay
    for i in range(attempts):
        try:
            return fn(value)
        except Exception:
            if i == attempts - 1:
                return None
            sleep(delay)
            delay *= 2
    return None


def call_model(df: DataFrame, column: str, model: Callable[[str], str], out: str = "answer",
               attempts: int = ATTEMPTS, first_delay: float = 1.0) -> DataFrame:
    """``(column, out)`` for every distinct non-null value of ``column``, one model call each.

    The answers are stored and read back, so that later actions call nothing again.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()

    def run(batches):
        for pdf in batches:
            answers = [call_with_retries(model, v, attempts, first_delay) for v in pdf[column]]
            yield pd.DataFrame({column: pdf[column], out: answers})

    return materialize(values.mapInPandas(run, f"`{column}` string, `{out}` string"), "answers")


# Path of the first candidate's text in a text-generation answer.
FIRST_CANDIDATE_TEXT = "$.candidates[0].content.parts[0].text"


def generate_text(prompts: DataFrame, model: Callable[[str], str], first_delay: float = 1.0) -> DataFrame:
    """``(prompt, text)``: the first candidate's text of the model's answer per distinct prompt."""
    answers = call_model(prompts, "prompt", model, first_delay=first_delay)
    return answers.select("prompt", F.get_json_object("answer", FIRST_CANDIDATE_TEXT).alias("text"))


SCORES = "array<struct<label: string, score: double>>"


def model_scores(values: DataFrame, column: str, model: Callable[[str], str], first_delay: float = 1.0
                 ) -> DataFrame:
    """``(column, result)``: the JSON payload ``{"inputs": value}`` scored once per distinct value.

    The answer is parsed as a list of label and score pairs (a list nested
    one level, as classification endpoints return it, is unwrapped); a
    failed call or an unparseable answer gives null.
    """
    payloads = values.select(F.col(column), F.to_json(F.struct(F.col(column).alias("inputs"))).alias("payload"))
    answers = call_model(payloads.select("payload"), "payload", model, first_delay=first_delay)
    parsed = answers.select(
        F.get_json_object("payload", "$.inputs").alias(column),
        F.when(F.get_json_object("answer", "$[0][0]").isNotNull(), F.from_json(F.get_json_object("answer", "$[0]"), SCORES))
        .otherwise(F.from_json("answer", SCORES)).alias("result"),
    )
    return parsed
