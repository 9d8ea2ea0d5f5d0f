"""Call a hosted language model from Spark tasks."""

from __future__ import annotations

import json
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL_CONF_KEY = "spark.skyledger.model.url"
NAME_CONF_KEY = "spark.skyledger.model.name"
TOKEN_ENV_VAR = "SKYLEDGER_MODEL_TOKEN"

CompletionFn = Callable[[str], str]


@dataclass(frozen=True)
class HostedModel:
    """Client for a chat-completions endpoint. Each executor reads the token from its environment."""

    url: str
    name: str
    attempts: int = 4
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 120.0

    @classmethod
    def from_settings(cls, spark: SparkSession) -> HostedModel:
        """Create a client from the Spark session configuration."""
        url = spark.conf.get(URL_CONF_KEY, None)
        name = spark.conf.get(NAME_CONF_KEY, None)
        if not (url and name):
            raise ValueError(
                f"Set {URL_CONF_KEY} and {NAME_CONF_KEY} to the model to ask."
            )
        return cls(url, name)

    def ask(self, prompt: str) -> str:
        """Return the completion, retrying rate-limit, server and network errors with backoff."""
        for attempt in range(self.attempts - 1):
            try:
                return self._post(prompt)
            except OSError as error:
                if (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code < 500
                    and error.code != 429
                ):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._post(prompt)

    def _post(self, prompt: str) -> str:
        body = {
            "model": self.name,
            "messages": [{"role": "user", "content": prompt}],
            "response_format": {"type": "json_object"},
        }
        headers = {"Content-Type": "application/json"}
        if token := os.environ.get(TOKEN_ENV_VAR):
            headers["Authorization"] = f"Bearer {token}"
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def _request_completions(
    ask: CompletionFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        replies, errors = [], []
        for prompt in batch["model_input"].to_pylist():
            try:
                reply, error = ask(prompt), None
            except (OSError, LookupError, ValueError) as exc:
                reply, error = None, f"{type(exc).__name__}: {exc}"
            replies.append(reply)
            errors.append(error)
        result_batch = batch.append_column("reply_text", pa.array(replies, pa.string()))
        yield result_batch.append_column("error", pa.array(errors, pa.string()))


def with_replies(
    inputs_df: DataFrame, ask: CompletionFn, concurrency: int
) -> DataFrame:
    """Add ``reply_text`` for each ``model_input``, or ``error`` if the request failed.

    At most ``concurrency`` requests are in flight at a time. Every evaluation of the DataFrame
    resends the requests, so write the result out before using it.
    """
    schema = f"{inputs_df.schema.toDDL()}, reply_text string, error string"
    return inputs_df.repartition(concurrency, "model_input").mapInArrow(
        partial(_request_completions, ask), schema
    )
