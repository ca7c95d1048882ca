"""Read, audit and restore CSV history files.

Each file has its own header, with column names in any case and order. Spark's CSV reader would
apply the first file's header to all files and silently swap columns. Instead, a first pass parses
the headers, and fields are then extracted using each file's own column positions. If a header
lacks `customer` or `product`, the entire file is rejected.

Fields may be double-quoted and are not trimmed. Empty or missing fields are null, extra fields
are ignored and blank lines are skipped. Loading and auditing use the same parser.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewkin.functions.text import is_blank
from viewkin.operators.interactions import INTERACTION_KEYS
from viewkin.operators.joins import lookup_join
from viewkin.operators.ranking import ROW_MASK
from viewkin.session import get_default_num_partitions
from viewkin.sources.scratch import Measured, materialize_with_stats

# Lower bound on the default chunk size that `restore_files` uses to split a file.
MIN_LINES_PER_FILE = 20_000

_LAYOUT_COLUMNS = ("header", "accepted", "customer_at", "product_at")
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class History:
    """The `(customer, product)` records of the accepted files, and the `path` of each other file."""

    records: DataFrame
    rejected_files: DataFrame


def read_history(spark: SparkSession, path: str) -> History:
    """Read a CSV file, or a directory of CSV files recursively. Duplicates and nulls are preserved."""
    if not path:
        raise ValueError("A path to the history files is needed, but it is empty")
    lines_df = read_lines(spark, path)
    headers, num_fields = _parse_headers(lines_df)
    layouts_df = headers.df.select("path", F.struct(*_LAYOUT_COLUMNS).alias("layout"))
    # Most files share one layout, so only the overrides are joined. If there are many, the join is salted by line.
    most_common_layout = (
        layouts_df.groupBy("layout")
        .count()
        .agg(F.max(F.struct("count", "layout"))["layout"])
        .first()[0]
    )
    default_layout = F.struct(
        *(
            F.lit(value).alias(name)
            for name, value in zip(
                _LAYOUT_COLUMNS, most_common_layout or ("", False, -1, -1)
            )
        )
    )
    layout_overrides = materialize_with_stats(
        layouts_df.where(F.col("layout") != default_layout)
    )
    non_blank_df = lookup_join(
        lines_df.select("path", "line").where(~is_blank(F.col("line"))),
        layout_overrides,
        "path",
        "left",
    )
    with_layout_df = non_blank_df.select(
        "line", F.coalesce("layout", default_layout).alias("layout")
    ).select("line", "layout.*")

    # Line numbers are not stable across reads, so drop every line equal to the header and add its duplicates back.
    duplicate_headers_df = headers.df.selectExpr(
        "explode(array_repeat(header, int(header_lines - 1))) AS line", *_LAYOUT_COLUMNS
    )
    data_lines_df = (
        with_layout_df.where("line != header")
        .union(duplicate_headers_df)
        .where("accepted")
    )
    records_df = _with_fields(data_lines_df, "line", num_fields).select(
        *_extract_key_columns(F.col("fields"))
    )
    return History(records_df, headers.df.where("NOT accepted").select("path"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `(path, line_no, line)`. Line numbers increase within a file but are not consecutive.

    They depend on Spark's input splits, so materialize the result before reading it more than once.
    """
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        # A split has fewer lines than bytes, so its line numbers never overlap those of the next split.
        f"_metadata.file_block_start + (monotonically_increasing_id() & {ROW_MASK}) AS line_no",
        "value AS line",
    )


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Return the acceptance status and the line and record counts of each file in `(path, line_no, line)`."""
    headers, num_fields = _parse_headers(lines_df)
    flagged_df = lookup_join(lines_df, headers, "path", "left").withColumn(
        "blank", is_blank(F.col("line"))
    )
    parsed_df = _with_fields(flagged_df, "line", num_fields).select(
        "path",
        F.expr("coalesce(accepted, false) AS accepted"),
        "blank",
        F.expr("NOT blank AND line_no > header_no AS data"),
        *_extract_key_columns(F.col("fields")),
    )
    row_counts_df = parsed_df.groupBy(*parsed_df.columns).agg(
        F.count("*").alias("lines")
    )
    is_complete = "(customer IS NOT NULL AND product IS NOT NULL)"
    return row_counts_df.groupBy("path", "accepted").agg(
        F.expr("sum(if(blank, lines, 0)) AS blank_lines"),
        F.expr("sum(if(data, lines, 0)) AS data_lines"),
        F.expr(
            f"if(accepted, sum(if(data AND NOT {is_complete}, lines, 0)), NULL) AS incomplete_rows"
        ),
        F.expr(
            f"if(accepted, count_if(data AND {is_complete}), NULL) AS distinct_pairs"
        ),
    )


def restore_files(
    lines_df: DataFrame, output_path: str, lines_per_file: int | None = None
) -> None:
    """Write history stored as `(path, line_no, line)` to a new partitioned directory of CSV files.

    Each file is written by a single task, so large files are split into chunks that repeat the header.
    The default chunk size is half the average number of lines per task, but at least `MIN_LINES_PER_FILE`.
    """
    num_partitions = get_default_num_partitions(lines_df.sparkSession)
    lines_per_file = lines_per_file or max(
        MIN_LINES_PER_FILE, lines_df.count() // (2 * num_partitions)
    )
    chunked_df = lines_df.selectExpr(
        "path", f"line_no div {lines_per_file} AS piece", "line_no", "line"
    )
    first_line = F.min(
        F.when(~is_blank(F.col("line")), F.struct("line_no", "line"))
    ).alias("first")
    file_name = F.concat_ws(
        "-",
        _sanitize_file_name(F.substring_index("path", "/", -1)),
        F.md5("path"),
        "piece",
    )
    metadata_columns = {
        "header": F.min("first").over(Window.partitionBy("path")),
        "folder": _sanitize_file_name(F.regexp_extract("path", "(.*)/", 1)),
        "file": file_name,
    }
    output_files = materialize_with_stats(
        chunked_df.groupBy("path", "piece")
        .agg(first_line)
        .withColumns(metadata_columns)
    )
    chunk_lines_df = lookup_join(chunked_df, output_files, ["path", "piece"]).select(
        "file", "folder", "line_no", "line"
    )
    repeated_headers_df = output_files.df.where("first != header").select(
        "file", "folder", "header.*"
    )
    partitioned_df = chunk_lines_df.union(repeated_headers_df).repartition(
        num_partitions, "file"
    )
    sorted_df = partitioned_df.sortWithinPartitions("folder", "file", "line_no").drop(
        "line_no"
    )
    sorted_df.write.partitionBy("folder", "file").text(output_path)


def _sanitize_file_name(name: Column) -> Column:
    return F.right(F.regexp_replace(name, "[^A-Za-z0-9.-]", "_"), F.lit(100))


def _parse_headers(lines_df: DataFrame) -> tuple[Measured, int]:
    """Return each file's `header_no`, `_LAYOUT_COLUMNS` and `header_lines` count, and the most fields in a usable header."""
    # Keep the text only for lines with both column names as fields, which leaves just a few groups per file.
    has_customer, has_product = (
        F.col("line").rlike(f'(?i)(^{_BYTE_ORDER_MARK}?|,)"?{name}"?(,|$)')
        for name in INTERACTION_KEYS
    )
    header_candidate = F.when(has_customer & has_product, F.col("line")).otherwise("")
    grouped_lines = lines_df.where(~is_blank(F.col("line"))).groupBy(
        "path", header_candidate.alias("header")
    )
    candidates_df = grouped_lines.agg(
        F.min("line_no").alias("header_no"), F.count("*").alias("header_lines")
    )
    first_line_df = candidates_df.groupBy("path").agg(
        F.expr("min(struct(header_no, header, header_lines)) AS first")
    )
    headers = materialize_with_stats(
        first_line_df.select("path", "first.*"),
        width="coalesce(max(size(split(header, ','))), 1)",
    )
    num_fields = headers.totals["width"]
    normalized_df = headers.df.withColumn(
        "names", F.lower(F.ltrim("header", F.lit(_BYTE_ORDER_MARK)))
    )
    positions_df = _with_fields(normalized_df, "names", num_fields).selectExpr(
        *headers.df.columns,
        "int(array_position(fields, 'customer')) - 1 AS customer_at",
        "int(array_position(fields, 'product')) - 1 AS product_at",
    )
    validated_df = positions_df.withColumn(
        "accepted", F.expr("customer_at >= 0 AND product_at >= 0")
    )
    return replace(headers, df=validated_df), num_fields


def _build_positional_schema(num_fields: int) -> str:
    return ", ".join(f"field{index} string" for index in range(num_fields))


def _with_fields(df: DataFrame, line_col: str, num_fields: int) -> DataFrame:
    parsed_df = df.withColumn(
        "_parsed", F.from_csv(line_col, _build_positional_schema(num_fields))
    )
    return parsed_df.selectExpr("*", "array(_parsed.*) AS fields").drop("_parsed")


def _extract_key_columns(fields: Column) -> list[Column]:
    return [F.get(fields, F.col(f"{key}_at")).alias(key) for key in INTERACTION_KEYS]
