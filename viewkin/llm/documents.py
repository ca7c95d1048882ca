"""Shared helpers for reading documents, deriving their keys and passing their columns through operators."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from viewkin.llm.arrays import slice_by_bytes
from viewkin.operators.joins import fits_broadcast
from viewkin.sources.scratch import Measured

# Sentinel for a null `doc_id` in sort and join keys.
NULL_ID = 2**63 - 1

# Key columns produced by `select_with_key`. Rows with the same key are duplicates of one document.
KEY_COLUMNS = ["id", "text_hash"]

# Approximate bytes of text per vectorized call. Bounds memory use and keeps the data in the CPU cache.
SLICE_BYTES = 512 * 1024


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split into non-empty tokens on space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it per element inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the `KEY_COLUMNS`, which are never null, followed by the given columns."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))
    return docs.select(
        doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("text_hash"), *columns
    )


def pack_row(docs: DataFrame, column_names: Sequence[str] | None = None) -> Column:
    """Pack the given columns (default: all) into a `row` struct to avoid collisions with an operator's own columns."""
    dtypes = dict(docs.dtypes)
    # Parquet cannot store void (all-null) columns, so cast them to string.
    fields = [
        (
            F.lit(None).cast("string").alias(n)
            if dtypes[n] == "void"
            else F.col(_quote_identifier(n))
        )
        for n in column_names or dtypes
    ]
    return F.struct(*fields).alias("row")


def unpack_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Select the fields of the `row` struct followed by `result_columns`, which replace fields of the same name."""
    passthrough_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in passthrough_fields),
        *result_columns,
    )


def attach(df: DataFrame, lookup: Measured, how: str = "inner") -> DataFrame:
    """Join a lookup table that is unique on `KEY_COLUMNS`, broadcasting it if it fits to avoid shuffling the text."""
    return df.join(
        F.broadcast(lookup.df) if fits_broadcast(lookup) else lookup.df,
        KEY_COLUMNS,
        how,
    )


def annotate(
    docs: DataFrame,
    func: Callable[..., Mapping[str, Any]],
    schema: str,
    *args: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, computed by `func` from Arrow arrays of the full texts and any `args` columns."""
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for row_slice in slice_by_bytes(columns[0], slice_bytes):
            # Copy each slice, because some Arrow functions, such as if_else, mishandle sliced string arrays.
            result = func(
                *(pa.concat_arrays([column[row_slice]]) for column in columns)
            )
            arrays = [pa.array(result[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    result_col = F.arrow_udf(process_batch, result_schema).asNondeterministic()(
        text_or_empty(), *args
    )
    return unpack_row(
        docs.select(pack_row(docs), result_col.alias("found")).select("row", "found.*"),
        *result_schema.names,
    )


def deterministic_sample(examples: DataFrame, limit: int) -> DataFrame:
    """Return the distinct rows of at most `limit` texts, sampled by hash so that the result is reproducible."""
    text_hash = F.xxhash64("text")
    max_hash = (
        examples.select(text_hash.alias("lot"))
        .distinct()
        .orderBy("lot")
        .limit(limit)
        .agg(F.max("lot"))
        .first()[0]
    )
    return examples.where(text_hash <= F.lit(max_hash)).distinct()


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes, plus one byte per row."""
    return docs.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
