"""Run batch inference against a hosted language model from Spark tasks and persist every reply."""

import json
import math
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from operator import getitem

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailmark.operators.replies import with_extracted_json
from tailmark.runtime import checkpoint, get_parallelism
from tailmark.sources.files import read_table_or_empty, write_table

# Any picklable callable that takes a prompt and returns the reply text.
LanguageModel = Callable[[str], str]

_STORED = "request_id string, created_at timestamp, reply_text string, status string, json_text string, error string"


@dataclass(frozen=True)
class HttpChatModel:
    """Client for an HTTP model endpoint that accepts chat messages as JSON.

    ``text_path`` is the sequence of keys and list indices that locates the reply text in the provider's response.
    """

    url: str
    model: str
    text_path: Sequence[str | int]
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_tokens: int = 4000
    timeout_seconds: float = 120.0

    def __call__(self, prompt: str) -> str:
        body = {
            "model": self.model,
            "max_tokens": self.max_tokens,
            "messages": [{"role": "user", "content": prompt}],
        }
        headers = {"Content-Type": "application/json", **self.headers}
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return reduce(getitem, self.text_path, json.load(response))


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, retry and commit settings for model calls.

    At most ``tasks * calls_per_task`` calls run concurrently, and failed calls are retried with exponential backoff.
    Replies are committed roughly every ``calls_per_commit`` calls, which bounds the work lost to an interruption.
    """

    tasks: int | None = None
    calls_per_task: int = 4
    attempts: int = 3
    first_wait_seconds: float = 1.0
    calls_per_commit: int = 5000

    def call(self, model: LanguageModel, prompt: str) -> tuple[str | None, str | None]:
        """Call the model with retries. Return ``(reply_text, None)``, or ``(None, last_error)`` if all attempts fail."""
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_wait_seconds * 2 ** (attempt - 1))
            try:
                return model(prompt), None
            except Exception as error:
                last_error = f"{type(error).__name__}: {error}"
        return None, last_error


def ask(
    requests: DataFrame,
    model: LanguageModel,
    store_path: str,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Send each row's ``prompt`` to the model and return the rows with reply_text, status, json_text and error.

    Every reply, including failures, is appended to the table at ``store_path``. Prompts with a cached
    successful reply are skipped, so a rerun pays only for new or unsuccessful prompts. The status
    is ok, invalid or no_json, or failed if the call itself did not succeed.
    """
    spark = requests.sparkSession

    def call_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.calls_per_task) as pool:
            for batch in filter(len, batches):
                texts, errors = zip(
                    *pool.map(
                        lambda prompt: policy.call(model, prompt),
                        batch["prompt"].to_pylist(),
                    )
                )
                batch = batch.append_column("reply_text", pa.array(texts, pa.string()))
                yield batch.append_column("call_error", pa.array(errors, pa.string()))

    requests = checkpoint(requests.withColumn("request_id", F.sha2("prompt", 256)))
    cached = read_table_or_empty(spark, store_path, _STORED).filter("status = 'ok'")
    pending = checkpoint(
        requests.select("request_id", "prompt")
        .distinct()
        .join(cached, "request_id", "left_anti")
    )
    n_commits = math.ceil(pending.count() / policy.calls_per_commit)
    for commit_index in range(n_commits):
        request_batch = pending.filter(
            f"pmod(xxhash64(request_id), {n_commits}) = {commit_index}"
        )
        raw_replies = request_batch.repartition(
            policy.tasks or get_parallelism(spark), "request_id"
        ).mapInArrow(
            call_model,
            "request_id string, prompt string, reply_text string, call_error string",
        )
        replies = with_extracted_json(raw_replies).selectExpr(
            "request_id",
            "current_timestamp() AS created_at",
            "prompt",
            "reply_text",
            "IF(call_error IS NULL, status, 'failed') AS status",
            "json_text",
            "coalesce(call_error, parse_error) AS error",
        )
        write_table(replies, store_path, append=True)

    best_reply = F.expr(
        "max_by(struct(reply_text, status, json_text, error), struct(status = 'ok', created_at)) AS reply"
    )
    stored_replies = (
        read_table_or_empty(spark, store_path, _STORED)
        .groupBy("request_id")
        .agg(best_reply)
    )
    return requests.join(stored_replies, "request_id").select(
        *requests.drop("request_id", "prompt").columns, "reply.*"
    )
