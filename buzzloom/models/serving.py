"""Wrap batch text models as Spark UDFs and SQL functions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from buzzloom.functions.text import MAX_PROMPTS

# Broadcast threshold. Models that need more memory than this are joined with the texts instead.
MAX_MODEL_BYTES = 256 << 20
_OVERHEAD_PER_WORD = 96
# Soft limit on text bytes per model call, to bound working memory. Individual texts are never truncated.
MAX_CALL_BYTES = 1 << 20

TextFunction = Callable[..., Column]


def estimate_model_bytes(word_col: str, values_per_word: Column) -> Column:
    """Return an aggregate expression for an upper bound on a vocabulary's memory use. Each word needs at least one row."""
    return F.zeroifnull(F.sum(F.octet_length(word_col))) + F.count("*") * (
        _OVERHEAD_PER_WORD + 8 * values_per_word
    )


def make_text_udf(model: Callable[..., pa.Array], return_type: str) -> TextFunction:
    """Create a UDF that applies `model(texts, *other_arguments)` to Arrow arrays.

    Each call receives between 1 and MAX_PROMPTS texts. Null texts skip the model and produce null.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        is_valid = pc.is_valid(arrays[0]).to_numpy(zero_copy_only=False)
        valid_rows = np.flatnonzero(is_valid)
        sizes = pc.binary_length(arrays[0]).drop_null().to_numpy()
        outputs = [
            model(*(array.take(valid_rows[batch]) for array in arrays))
            for batch in _iter_batch_slices(sizes)
        ]
        combined = pa.chunked_array(
            [output.cast(arrow_type) for output in outputs], arrow_type
        ).combine_chunks()
        if len(combined) != len(valid_rows):
            raise ValueError(
                f"the model gave {len(combined)} answers for {len(valid_rows)} texts"
            )
        return combined.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return F.arrow_udf(apply, spark_type)


def define_sql_function(
    spark: SparkSession, name: str, body: str, return_type: str = "STRING"
) -> None:
    """Define the temporary SQL function `name(text)`. Spark rewrites subqueries in its body as joins."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(text STRING) RETURNS {return_type} RETURN {body}"
    )


def register_text_function(
    spark: SparkSession, name: str, udf: TextFunction, *subqueries: str
) -> None:
    """Register a `make_text_udf` UDF as the SQL function `name(text)`. The subqueries supply its other arguments."""
    spark.udf.register(f"{name}_model", udf)
    arguments = ", ".join(["text", *(f"({subquery})" for subquery in subqueries)])
    define_sql_function(
        spark, name, f"`{name}_model`({arguments})", udf.returnType.simpleString()
    )


def _iter_batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = min(
            start + MAX_PROMPTS,
            np.searchsorted(
                end_offsets, end_offsets[start] + MAX_CALL_BYTES, side="right"
            ),
        )
        yield slice(start, stop)
        start = stop
