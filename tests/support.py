"""Shared test data, brute-force reference implementations and assertion helpers."""

import math
import random
import threading
from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewkin import schemas

LOW_LIMITS_CONF = {
    "spark.viewkin.broadcastBytes": "0",
    "spark.viewkin.hotKeyRows": "4",
    "spark.viewkin.blockSize": "4",
    "spark.viewkin.giantBasket": "12",
    # This time zone has a DST gap from 02:00 to 03:00 on 2025-03-09.
    "spark.sql.session.timeZone": "America/New_York",
}

# Disable AQE so that Spark preserves the partitioning chosen by the library.
FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}

# A dataset small enough to compute the expected results by hand.
SAMPLE_BASKETS = {
    "C1": ["P101", "P121", "P131", "P201"],
    "C2": ["P101", "P201"],
    "C3": ["P121", "P201"],
}

# Keys that are easily mishandled: empty, padded, differing in case or Unicode normalization, or outside the BMP.
EDGE_CASE_KEYS = [
    "",
    " P1",
    "p1",
    "P1\t",
    "a&b=c",
    "50%",
    "é",
    "e\u0301",
    "Ｘ",
    "\U0001f9e6",
    "x" * 3000,
]


def create_session(spark, conf):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def create_arrow_table(records, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def create_df(spark, records, schema=schemas.INTERACTIONS):
    return spark.createDataFrame(
        create_arrow_table(records, schema), StructType.fromDDL(schema)
    )


def write_parquet(path, records, schema=schemas.INTERACTIONS):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(records, schema), path)
    return str(path)


def baskets_to_pairs(baskets):
    return [
        (customer, product)
        for customer, products in baskets.items()
        for product in products
    ]


def timestamp_at(minutes):
    return datetime(2025, 3, 9) + timedelta(minutes=minutes)


def make_skewed_interactions(seed=0, n_customers=60, products=30):
    """Generate synthetic views with a hot product, three crawlers, edge-case keys, duplicates and nulls."""
    rng = random.Random(seed)
    catalog = [f"P{i}" for i in range(products)] + EDGE_CASE_KEYS
    weights = [1 / (rank + 1) for rank in range(len(catalog))]
    baskets = {
        f"C{i}": rng.choices(catalog, weights, k=rng.randint(1, 9))
        for i in range(n_customers)
    }
    baskets |= {
        crawler: rng.sample(catalog, len(catalog) * 2 // 3)
        for crawler in ("", "c1", " C1")
    }
    return baskets_to_pairs(baskets) * 2 + [
        ("loner", "unshared"),
        (None, "P0"),
        (None, "ghost"),
        ("C1", None),
        (None, None),
    ]


def build_baskets(interactions):
    baskets = defaultdict(set)
    for customer, product in interactions:
        if customer is not None and product is not None:
            baskets[customer].add(product)
    return baskets


def brute_force_counts(interactions):
    """Return the distinct customer counts per product pair and per product."""
    baskets = build_baskets(interactions).values()
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return pair_counts, Counter(product for basket in baskets for product in basket)


def brute_force_model(interactions):
    pair_counts, product_counts = brute_force_counts(interactions)
    return [
        (a, b, count / math.sqrt(product_counts[a] * product_counts[b]))
        for (a, b), count in pair_counts.items()
    ]


def brute_force_lists(interactions, k, min_shared=1):
    """Return each product's top `k` neighbors as `(product, rank, item, score)`, ranked with exact fractions."""
    pair_counts, product_counts = brute_force_counts(interactions)
    neighbors = defaultdict(list)
    for (a, b), count in pair_counts.items():
        if count >= min_shared:
            squared_score = Fraction(
                count * count, product_counts[a] * product_counts[b]
            )
            neighbors[a].append((-squared_score, b))
            neighbors[b].append((-squared_score, a))
    return [
        (product, rank, item, math.sqrt(-neg_squared_score))
        for product, candidates in neighbors.items()
        for rank, (neg_squared_score, item) in enumerate(sorted(candidates)[:k], 1)
    ]


def top_k_by_score(scores, k):
    """Return the `k` highest-scoring `(key, score)` pairs, breaking ties by ascending key."""
    return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]


def build_neighbor_map(model):
    neighbors = defaultdict(dict)
    for a, b, value in model:
        neighbors[a][b] = neighbors[b][a] = value
    return neighbors


def expected_stored_lists(model, k=3):
    """Return each product's top `k` `(item, score)` list and the fallback list, given `(p1, p2, value)` rows."""
    fallback = [(item, 0.0) for item in sorted({a for a, _, _ in model})[:k]]
    return {
        product: top_k_by_score(scores, k)
        for product, scores in build_neighbor_map(model).items()
    }, fallback


def rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to nine digits. `actual` may be a DataFrame."""
    actual = actual if isinstance(actual, list) else rows(actual)
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(got, wanted), f"{got} != {wanted}"


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return repr([_sort_key(element) for element in value])
    return f"{value:.5f}" if isinstance(value, float) else repr(value)


def _is_close(got, wanted):
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def connect_duckdb(folder):
    """Return an in-memory DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    for path in folder.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


_recording = threading.local()


@contextmanager
def written_plans():
    """Collect the physical plan of every DataFrame that this thread writes inside the `with` block."""
    _recording.plans = []
    try:
        yield _recording.plans
    finally:
        del _recording.plans


def record_write_plans(monkeypatch):
    """Patch `DataFrameWriter` to record plans for `written_plans` until the `MonkeyPatch` is undone."""
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        if hasattr(_recording, "plans"):
            _recording.plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


class FileStreamSource:
    """A file-based streaming source that tests write to one batch at a time."""

    def __init__(self, spark, folder, schema):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._files = 0
        folder.mkdir()

    def send(self, *records):
        self._files += 1
        # Write to a hidden file, which Spark ignores, then rename it so a running query never reads a partial file.
        temp_path = self._folder / f".{self._files}.parquet"
        write_parquet(temp_path, records, self._schema)
        temp_path.rename(self._folder / f"{self._files}.parquet")

    def stream(self):
        return self._spark.readStream.schema(self._schema).parquet(str(self._folder))


def drain(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()
