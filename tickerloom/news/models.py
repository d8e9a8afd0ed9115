"""Model backends that return replies to prompts.

A model is any function that maps a DataFrame of prompts to a DataFrame of ``link`` and ``reply``,
with at most one row per link.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tickerloom.operators.keyed import earliest_per_key
from tickerloom.session import get_shuffle_partitions

MAX_NEW_TOKENS = 220

Model = Callable[[DataFrame], DataFrame]
# Takes system prompts, user prompts and max new tokens; returns one completion per prompt pair.
Generator = Callable[[Sequence[str], Sequence[str], int], Sequence[str]]


def recorded_model(model_replies: DataFrame) -> Model:
    """Return a model that replays the first recorded reply for each article's link."""

    def get_replies(prompts: DataFrame) -> DataFrame:
        first_replies = earliest_per_key(model_replies, ["link"], ["reply_id"])
        return first_replies.join(prompts.hint("merge"), "link", "left_semi").select(
            "link", "reply"
        )

    return get_replies


def generative_model(
    load_generator: Callable[[], Generator],
    batch_size: int = 16,
    max_new_tokens: int = MAX_NEW_TOKENS,
) -> Model:
    """Return a model that runs on the executors, loading the generator once per Python worker."""

    def make_predict_fn() -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        generate = load_generator()
        return lambda system, user: np.array(
            generate(system, user, max_new_tokens), dtype=object
        )

    def get_replies(prompts: DataFrame) -> DataFrame:
        reply_udf = predict_batch_udf(
            make_predict_fn, return_type=StringType(), batch_size=batch_size
        )
        # Inference costs far more than shuffling the prompts, so repartition them evenly, and into
        # enough partitions that losing an executor causes little recomputation.
        spark = prompts.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        repartitioned = prompts.repartition(num_partitions, "link")
        return repartitioned.select(
            "link", reply_udf("system_prompt", "user_prompt").alias("reply")
        )

    return get_replies


def load_chat_model(name_or_path: str) -> Generator:
    """Load an instruction-tuned model for greedy decoding. Requires ``transformers``."""
    try:
        from transformers import pipeline
    except ImportError as error:
        raise ImportError(
            "Install transformers on the executors to run a chat model."
        ) from error
    chat_pipeline = pipeline("text-generation", model=name_or_path)
    chat_pipeline.tokenizer.padding_side = "left"

    def generate(
        system_prompts: Sequence[str], user_prompts: Sequence[str], max_new_tokens: int
    ) -> list[str]:
        conversations = [
            [
                {"role": role, "content": text}
                for role, text in zip(("system", "user"), pair)
            ]
            for pair in zip(system_prompts, user_prompts)
        ]
        generate_kwargs = {
            "do_sample": False,
            "max_new_tokens": max_new_tokens,
            "return_full_text": False,
        }
        outputs = chat_pipeline(
            conversations, batch_size=len(conversations), **generate_kwargs
        )
        return [completion["generated_text"] for completion, *_ in outputs]

    return generate
