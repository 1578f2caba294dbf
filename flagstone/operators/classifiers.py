"""Classifiers that answer a flag's prompt with true or false.

A classifier maps a frame with a ``prompt`` column to the same frame with a
boolean ``value``.  The keyword classifier is a column expression; the chat
classifier calls a model client from executor Python workers, one client per
partition, and reads replies strictly (exactly 'True' is true) or tells unclear
ones apart, so that they can be asked again instead of counting as false.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flagstone.functions.replies import parse_boolean, parse_boolean_lenient
from flagstone.operators.keywords import DEFAULT_RULES, classify_keywords
from flagstone.sources.tables import materialize

REPLY_TOKEN_CAP = 300


def keyword_classifier(rules=DEFAULT_RULES) -> Callable[[DataFrame], DataFrame]:
    """Classifier backed by the ordered keyword rules, evaluated in the JVM."""
    def classify(df: DataFrame) -> DataFrame:
        return df.withColumn("value", classify_keywords(F.col("prompt"), rules))
    return classify


class ChatClient:
    """Interface of a chat model: one user message in, the reply text out."""

    def reply(self, prompt: str, max_tokens: int = REPLY_TOKEN_CAP) -> str:
        raise NotImplementedError


def ask_chat_model(df: DataFrame, client_factory: Callable[[], ChatClient],
                   partitions: int | None = None, max_tokens: int = REPLY_TOKEN_CAP) -> DataFrame:
    """Add ``reply_text`` by sending each row's ``prompt`` as one user message.

    ``client_factory`` runs on the executors, once per partition.  A failed
    call raises and fails the task (and, after retries, the job) rather than
    becoming a false answer.  ``partitions`` bounds concurrent calls.
    """
    source = df.repartition(partitions) if partitions else df
    schema = T.StructType(source.schema.fields + [T.StructField("reply_text", T.StringType(), True)])

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            batch = batch.copy()
            batch["reply_text"] = [client.reply(p, max_tokens) for p in batch["prompt"]]
            yield batch

    return source.mapInPandas(call, schema)


def classify_llm(prompts: DataFrame, client_factory: Callable[[], ChatClient],
                 partitions: int | None = None) -> DataFrame:
    """Add each prompt's ``reply_text`` and ``feature_value``, true exactly for the reply 'True'.

    The replies are stored at once, so later actions on the result don't ask again.
    """
    replied = materialize(ask_chat_model(prompts, client_factory, partitions))
    return replied.withColumn("feature_value", parse_boolean(F.col("reply_text")))


def chat_classifier(client_factory: Callable[[], ChatClient], partitions: int | None = None,
                    unclear: bool = False) -> Callable[[DataFrame], DataFrame]:
    """Classifier that asks a chat model and reads 'True' as true, anything else as false.

    With ``unclear``, only 'true' and 'false' in any case are answers, and
    other replies give null.
    """
    read = parse_boolean_lenient if unclear else parse_boolean

    def classify(df: DataFrame) -> DataFrame:
        replied = ask_chat_model(df, client_factory, partitions)
        return replied.withColumn("value", read(F.col("reply_text")))
    return classify
