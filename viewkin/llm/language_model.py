"""Text scoring with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

The model uses the Chinese restaurant process representation. Each context word has a restaurant whose
customers are the tokens that follow it, and each distinct bigram is a dish. Every table adds a customer
to a shared root (unigram) restaurant, whose base distribution is uniform. If word w has c customers and
t tables in restaurant u, which has c(u) customers and t(u) tables in total, then

    p(w | u) = (c - discount * t + (strength + discount * t(u)) * p(w)) / (strength + c(u)).

Table counts are inferred by blocked Gibbs sampling. Given the root probabilities and one auxiliary gamma
variable per restaurant, all dishes are independent. They are therefore hash-partitioned into blocks
regardless of context, which avoids skew from frequent words. Each sweep takes two shuffles: one sends table
counts to the word blocks, and the other returns resampled weights. Predictions average the post-burn-in sweeps.

Words and bigrams are identified by 64-bit hashes. No DataFrame is collected or broadcast.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.llm.arrays import (
    WHITESPACE_TOKEN_TABLE,
    lengths_to_offsets,
    run_start_mask,
    factorize_hashes,
    hash_pairs,
    run_start_indices,
    slice_by_bytes,
    sort_hashes,
    split_words,
)
from viewkin.llm.columns import Columns, take_rows
from viewkin.llm.documents import SLICE_BYTES, total_text_bytes, text_or_empty
from viewkin.llm.parcels import (
    AS_PACKED,
    PARCELS,
    Blocks,
    pivot_by_kind,
    route_messages,
    keep,
    select_kinds,
    serialize_records,
    per_block,
    send,
    compute_num_tasks,
    deserialize_records,
)
from viewkin.llm.seating import sample_table_counts
from viewkin.operators.ranking import PARTITION_SHIFT, ROW_MASK
from viewkin.sources.scratch import (
    IterationScratch,
    materialize,
    materialize_with_stats,
    shuffles_freed,
)

# Approximate bytes of input text per document batch, and per block of dishes or words.
BATCH_BYTES = 8 * 1024 * 1024

# Blocks per Gibbs sweep task. A sweep only reads words and shared dishes, which are a small part of a block.
SWEEP_BLOCKS = 8

# Blocks per task when counting or looking up words.
WORD_BLOCKS = 4

# Elements per chunk, small enough for arrays to stay in the CPU cache across chained operations.
_CACHED = 1 << 15

# End-of-text token, appended to every text. It also serves as the context of the first word.
END = 0

# Stored per word and retained sweep: its restaurant's table count, and its customer and table counts in the root.
_SAMPLED = ("tables", "servings", "root_tables")

_SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, unigram_log10 double, log10_probability double"

MessageBatches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SamplerConfig:
    """Pitman-Yor hyperparameters shared by all restaurants, and the numbers of burn-in and retained Gibbs sweeps."""

    discount: float = 0.8
    strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.discount < 1
            and self.strength > 0
            and self.burn_in >= 0
            and self.samples > 0
        ):
            raise ValueError(f"Invalid parameters: {self}")


class _RootState(NamedTuple):
    """Root restaurant totals after one sweep, plus the vocabulary size and the training token count."""

    customers: int
    tables: int
    words: int
    tokens: int

    def new_table_weight(self, sampler: SamplerConfig) -> float:
        """Return the weight of a new root table. The uniform base has one extra outcome for out-of-vocabulary words."""
        return (sampler.strength + sampler.discount * self.tables) / (self.words + 1)


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model. `seating` holds the serialized `dishes`, `extra_tables` and `words` of each block."""

    sampler: SamplerConfig
    blocks: Blocks
    seating: DataFrame
    roots: tuple[_RootState, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, sampler: SamplerConfig = SamplerConfig()
    ) -> "PitmanYorModel":
        """Fit the model on the `text` column, split on whitespace, ASCII-lowercased and terminated with `END`.

        A null or empty text yields only the end token. Duplicate rows each count, and other columns are ignored.
        Fitting on no documents gives an empty vocabulary, so the unknown word has probability 1.
        """
        blocks = Blocks.holding(total_text_bytes(docs), BATCH_BYTES)
        scratch = IterationScratch(docs.sparkSession)
        with shuffles_freed(docs.sparkSession):
            with scratch.next():
                texts = docs.select(text_or_empty().alias("text")).sortWithinPartitions(
                    "text"
                )
                partial_counts = texts.mapInArrow(
                    partial(_count_bigrams, blocks), PARCELS
                )
                bigrams = route_messages(blocks, partial_counts, _sum_bigram_counts)
                dish_messages = per_block(
                    blocks, partial(_initialize_dishes, blocks), bigrams
                )
                counts = _materialize_messages(
                    dish_messages, "dishes", "tallies", "shared", "named"
                )
                extra_tables, words, roots = _run_gibbs_sampler(counts, blocks, sampler)
            with scratch.next():
                seating = (
                    select_kinds(counts, "dishes").union(extra_tables).union(words)
                )
                return cls(
                    sampler,
                    blocks,
                    _materialize_messages(seating, "dishes", "extra_tables", "words"),
                    roots,
                )

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return self.roots[0].tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `unigram_log10`, `log10_probability` and `perplexity` per row.

        `n_known` counts in-vocabulary tokens. `unigram_log10` is the score of an add-one unigram baseline.
        A null or empty text has only the end token. Duplicate rows and null IDs are scored normally,
        other columns are ignored, and empty input gives an empty result.
        """
        with shuffles_freed(docs.sparkSession):
            batches, homes = _encode_documents(docs)
            predictor = _Predictor(self.sampler, self.roots)

            def lookup(
                key_fn: Callable,
                serve_fn: Callable,
                columns: list[str],
                kinds: list[str],
                per_task: int,
            ) -> DataFrame:
                key_inputs = batches.select("block", *columns).coalesce(
                    compute_num_tasks(docs.sparkSession, homes, per_task)
                )
                requests = route_messages(
                    self.blocks,
                    key_inputs.mapInArrow(
                        partial(_send_lookup_requests, key_fn, self.blocks), PARCELS
                    ),
                )
                inputs = requests, select_kinds(self.seating, *kinds)
                responses = per_block(
                    self.blocks, partial(serve_fn, homes), *inputs, per_task=per_task
                )
                return route_messages(homes, materialize(responses, **AS_PACKED))

            dishes = lookup(
                _dish_keys,
                _serve_dish_lookups,
                ["vocabulary", "tokens"],
                ["dishes", "extra_tables"],
                1,
            )
            serve_words = partial(_serve_word_lookups, self.sampler.samples)
            words = lookup(
                _word_keys, serve_words, ["vocabulary"], ["words"], WORD_BLOCKS
            )
            encoded_docs = select_kinds(batches, "vocabulary", "tokens", "texts")
            scores = per_block(
                homes,
                predictor.score_batch,
                encoded_docs,
                dishes,
                words,
                schema=_SCORES,
            )
        return scores.withColumn(
            "perplexity", F.expr("pow(10, -log10_probability / n_tokens)")
        )


def _materialize_messages(messages: DataFrame, *kinds: str) -> DataFrame:
    return materialize(pivot_by_kind(messages, *kinds), **AS_PACKED)


def _run_gibbs_sampler(
    counts: DataFrame, blocks: Blocks, sampler: SamplerConfig
) -> tuple[DataFrame, DataFrame, tuple[_RootState, ...]]:
    """Run all sweeps and return the summed `extra_tables`, the `words` and the root states of the retained ones."""

    def materialize_words(messages: DataFrame) -> tuple[DataFrame, _RootState]:
        totals = {
            name: f"coalesce(sum(sums[{i}]), 0)"
            for i, name in enumerate(_RootState._fields)
        }
        materialized = materialize_with_stats(
            pivot_by_kind(messages, "words", "weights"), AS_PACKED, **totals
        )
        return materialized.df, _RootState(**materialized.totals)

    spark = counts.sparkSession
    map_blocks = partial(per_block, blocks, per_task=SWEEP_BLOCKS)
    word_counts = route_messages(
        blocks, select_kinds(counts, "tallies"), _sum_word_counts
    )
    word_state, root = materialize_words(
        per_block(blocks, _initialize_words, word_counts, per_task=WORD_BLOCKS)
    )
    # Every sweep reads these, so materialize them separately into a small number of files.
    shared = select_kinds(counts, "shared", "named").coalesce(
        compute_num_tasks(spark, blocks, SWEEP_BLOCKS)
    )
    shared = materialize(shared, **AS_PACKED)
    prev_outputs = []
    roots = []
    scratch = IterationScratch(spark)
    for iteration in range(sampler.burn_in + sampler.samples):
        sweep = _GibbsSweep(sampler, blocks, iteration, root)
        with scratch.next():
            dish_state = _materialize_messages(
                map_blocks(sweep.seat_dishes, shared, *prev_outputs),
                "extra_tables",
                "opened",
            )
            opened = route_messages(blocks, select_kinds(dish_state, "opened"))
            word_state, root = materialize_words(
                map_blocks(sweep.seat_root, select_kinds(word_state, "words"), opened)
            )
        prev_outputs = [
            select_kinds(dish_state, "extra_tables"),
            route_messages(blocks, select_kinds(word_state, "weights")),
        ]
        roots.append(root)
    return (
        prev_outputs[0],
        select_kinds(word_state, "words"),
        tuple(roots[sampler.burn_in :]),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the token count of each text."""
    hashes, lengths = [], []
    for rows in slice_by_bytes(texts, SLICE_BYTES):
        words = split_words(texts[rows], WHITESPACE_TOKEN_TABLE)
        hashes.append(np.insert(words.hashes(), words.bounds[1:], END))
        lengths.append(words.counts() + 1)
    return np.concatenate(hashes), np.concatenate(lengths)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], BATCH_BYTES)
    )


def _previous_tokens(tokens: np.ndarray) -> np.ndarray:
    return np.roll(tokens, 1)


def _chunk_slices(count: int) -> Iterator[slice]:
    return (slice(start, start + _CACHED) for start in range(0, count, _CACHED))


def _make_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    keys = np.empty(len(word), np.uint64)
    for rows in _chunk_slices(len(keys)):
        keys[rows] = hash_pairs(context[rows], word[rows])
    return keys


def _sum_by_key(records: Columns, keys: np.ndarray, *fields: str) -> Columns:
    """Group records by key and sum `fields`, returning one record per key in key order."""
    keys, order = sort_hashes(keys)
    is_first = run_start_mask(keys)
    summed = take_rows(records, order.compress(is_first))
    duplicates = np.flatnonzero(~is_first)
    sources = order.take(duplicates)
    targets = duplicates - np.arange(1, len(duplicates) + 1)
    for field in fields:
        np.add.at(summed[field], targets, records[field].take(sources))
    return summed


def _sum_bigram_counts(bigrams: Columns) -> Columns:
    return _sum_by_key(
        bigrams, _make_keys(bigrams["context"], bigrams["word"]), "count"
    )


def _sum_word_counts(tallies: Columns) -> Columns:
    return _sum_by_key(tallies, tallies["key"], "count", "followers", "contexts")


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray | int, size: int
) -> np.ndarray:
    totals = np.zeros(size, np.int64)
    np.add.at(totals, group_ids, values)
    return totals


def _count_bigrams(blocks: Blocks, batches: Iterator[pa.RecordBatch]) -> MessageBatches:
    return (
        send("bigrams", _extract_bigrams(blocks, batch["text"]), blocks.fan_out)
        for batch in _split_batches(batches)
    )


def _extract_bigrams(blocks: Blocks, texts: pa.Array) -> Columns:
    words, tokens = factorize_hashes(_tokenize(texts)[0])
    pairs, counts = np.unique(
        _previous_tokens(tokens).astype(np.int64) << 32 | tokens, return_counts=True
    )
    context = words.take(pairs >> 32)
    word = words.take(pairs & 0xFFFFFFFF)
    return {
        "to": blocks.of(_make_keys(context, word)),
        "context": context,
        "word": word,
        "count": counts,
    }


def _index_dish_words(dishes: Columns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct words in `dishes`, and each dish's context and word as indices into them."""
    words, indices = factorize_hashes(
        np.concatenate([dishes["context"], dishes["word"]])
    )
    return words, *indices.reshape(2, -1)


def _initialize_dishes(blocks: Blocks, block: int, bigrams: Columns) -> MessageBatches:
    """Initialize each dish with one table. Only `shared` dishes, those with multiple customers, can have more."""
    del bigrams["to"]
    dishes = _sum_bigram_counts(bigrams)
    bigrams.clear()
    yield keep(
        "dishes",
        block,
        {
            "key": _make_keys(dishes["context"], dishes["word"]),
            "count": dishes["count"],
        },
    )

    words, context, word = _index_dish_words(dishes)
    word_counts = {
        "to": blocks.of(words),
        "key": words,
        "count": _sum_by_group(word, dishes["count"], len(words)),
        "followers": _sum_by_group(context, 1, len(words)),
        "contexts": _sum_by_group(word, 1, len(words)),
    }
    yield send("tallies", word_counts, blocks.fan_out)

    shared = take_rows(dishes, np.flatnonzero(dishes["count"] > 1))
    words, context, word = _index_dish_words(shared)
    yield keep(
        "shared", block, {"context": context, "word": word, "count": shared["count"]}
    )
    yield keep("named", block, {"key": words})


def _initialize_words(block: int, tallies: Columns) -> MessageBatches:
    del tallies["to"]
    words = _sum_word_counts(tallies)
    yield _make_word_message(block, words, words["contexts"].sum(), len(words["key"]))


def _make_word_message(
    block: int, words: Columns, customers: int, tables: int
) -> pa.RecordBatch:
    return keep(
        "words",
        block,
        words,
        [customers, tables, len(words["key"]), words["count"].sum()],
    )


def _sample_column_names(sample_idx: int) -> list[str]:
    """Return the names of the columns that a retained sweep adds to the word records."""
    return [f"{name}_{sample_idx}" for name in _SAMPLED]


def _route_keys(blocks: Blocks, keys: np.ndarray, home: int) -> Columns:
    """Address each key to its block, with the source block (`home`) and position (`place`) for the response."""
    positions = np.arange(len(keys), dtype=np.int32)
    return {
        "to": blocks.of(keys),
        "key": keys,
        "home": np.full_like(positions, home),
        "place": positions,
    }


@dataclass(frozen=True)
class _GibbsSweep:
    """The two phases of one Gibbs sweep. RNGs are seeded per sweep, phase and block, so retries are deterministic."""

    sampler: SamplerConfig
    blocks: Blocks
    number: int
    root: _RootState

    @property
    def is_kept(self) -> bool:
        return self.number >= self.sampler.burn_in

    def seat_dishes(
        self,
        block: int,
        shared: Columns,
        named: Columns,
        weights: Columns | None = None,
        extra_tables: Columns | None = None,
    ) -> MessageBatches:
        """Sample each shared dish's table count, and send the number beyond the first to both words as `opened`."""
        sampler = self.sampler
        if weights is None:
            # Start the chain at the typical state of a single restaurant, where tables follow a power law in customers.
            tables = np.rint(shared["count"] ** sampler.discount).astype(np.int64)
        else:
            weights = _sort_by_position(weights)
            parent = weights["parent"].take(shared["word"]).astype(float) / (
                sampler.strength + self.root.customers
            )
            rng = np.random.default_rng([sampler.seed, self.number, 0, block])
            new_table_weight = weights["opening"].take(shared["context"]) * parent
            tables = sample_table_counts(
                shared["count"], new_table_weight, sampler.discount, rng
            )
        extra, num_words = tables - 1, len(named["key"])
        running_total = extra_tables["count"] if extra_tables else 0
        yield keep(
            "extra_tables", block, {"count": running_total + extra * self.is_kept}
        )
        opened = {
            f"as_{role}": _sum_by_group(shared[role], extra, num_words)
            for role in ("context", "word")
        }
        yield send(
            "opened",
            _route_keys(self.blocks, named["key"], block) | opened,
            self.blocks.fan_out,
        )

    def seat_root(
        self, block: int, words: Columns, opened: Columns | None = None
    ) -> MessageBatches:
        """Sample root table counts with the bigram tables as customers, and send back resampled word `weights`."""
        sampler = self.sampler
        rng = np.random.default_rng([self.sampler.seed, self.number, 1, block])
        tables = words["followers"]
        root_customers = words["contexts"]
        if opened is not None:
            word_idx = np.searchsorted(words["key"], opened["key"])
            tables = tables + _sum_by_group(word_idx, opened["as_context"], len(tables))
            root_customers = root_customers + _sum_by_group(
                word_idx, opened["as_word"], len(root_customers)
            )
        new_table_weight = self.root.new_table_weight(sampler)
        root_tables = sample_table_counts(
            root_customers,
            np.full(len(root_customers), new_table_weight),
            sampler.discount,
            rng,
        )

        if self.is_kept:
            words = words | dict(
                zip(
                    _sample_column_names(self.number - sampler.burn_in),
                    (tables, root_customers, root_tables),
                )
            )
        yield _make_word_message(block, words, root_customers.sum(), root_tables.sum())
        if opened is not None:
            sampled = {
                "opening": sampler.discount
                * rng.gamma(sampler.strength / sampler.discount + tables),
                "parent": rng.gamma(
                    root_customers - sampler.discount * root_tables + new_table_weight
                ),
            }
            weights = {
                name: np.maximum(values, 1e-30).astype(np.float32)[word_idx]
                for name, values in sampled.items()
            }
            yield send(
                "weights",
                {"to": opened["home"], "place": opened["place"], **weights},
                self.blocks.fan_out,
            )


def _encode_documents(docs: DataFrame) -> tuple[DataFrame, Blocks]:
    """Dictionary-encode texts into one `block` per batch, with `tokens` as indices into the batch's `vocabulary`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            hashes, lengths = _tokenize(batch["text"])
            words, tokens = factorize_hashes(hashes)
            ids = batch["doc_id"]
            texts = {
                "doc_id": np.asarray(ids.fill_null(0)),
                "has_no_id": np.asarray(ids.is_null()),
                "length": lengths,
            }
            payloads = {
                "vocabulary": {"key": words},
                "tokens": {"word": tokens},
                "texts": texts,
            }
            yield pa.record_batch(
                {
                    name: [serialize_records(payload)]
                    for name, payload in payloads.items()
                }
            )

    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    materialized = materialize_with_stats(
        rows.mapInArrow(encode, "vocabulary binary, tokens binary, texts binary")
        .withColumn("id", F.monotonically_increasing_id())
        .selectExpr(
            "*",
            f"shiftright(id, {PARTITION_SHIFT}) AS part",
            f"id & {ROW_MASK} AS number",
        ),
        AS_PACKED,
        parts="coalesce(max(part) + 1, 1)",
        numbers="coalesce(max(number) + 1, 1)",
    )
    num_partitions = materialized.totals["parts"]
    max_batches = materialized.totals["numbers"]
    encoded = materialized.df.selectExpr(
        f"int(number * {num_partitions} + part) AS block",
        "vocabulary",
        "tokens",
        "texts",
    )
    return encoded, Blocks.holding(num_partitions * max_batches - 1, 1)


def _send_lookup_requests(
    keys_of: Callable[..., np.ndarray],
    blocks: Blocks,
    batches: Iterator[pa.RecordBatch],
) -> MessageBatches:
    """Send each batch's distinct keys to their blocks. The keys are sorted, so keys and positions compress well."""
    for home, *payloads in (row for batch in batches for row in zip(*batch.columns)):
        keys = keys_of(
            *(deserialize_records(payload.as_buffer()) for payload in payloads)
        )
        yield send("asked", _route_keys(blocks, keys, home.as_py()), blocks.fan_out)


def _word_keys(vocabulary: Columns) -> np.ndarray:
    return vocabulary["key"]


def _dish_keys(vocabulary: Columns, tokens: Columns) -> np.ndarray:
    keys = _bigram_keys(vocabulary["key"], tokens["word"])
    keys.sort()
    return keys.compress(run_start_mask(keys))


def _bigram_keys(vocabulary: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    hashes = vocabulary.take(np.concatenate([tokens[-1:], tokens]))
    return _make_keys(hashes[:-1], hashes[1:])


def _sort_by_position(responses: Columns) -> Columns:
    order = np.empty(len(responses["place"]), np.int64)
    order[responses["place"]] = np.arange(len(order))
    return take_rows(
        {
            name: column
            for name, column in responses.items()
            if name not in ("to", "place")
        },
        order,
    )


def _serve_dish_lookups(
    homes: Blocks,
    _: int,
    asked: Columns | None = None,
    dishes: Columns | None = None,
    extra_tables: Columns | None = None,
) -> MessageBatches:
    if dishes:
        dishes["extra_tables"] = np.zeros_like(dishes["count"])
        dishes["extra_tables"][dishes["count"] > 1] = extra_tables["count"]
    if asked:
        yield send(
            "dishes",
            _build_lookup_responses(asked, dishes, ["count", "extra_tables"]),
            homes.fan_out,
        )


def _serve_word_lookups(
    samples: int,
    homes: Blocks,
    _: int,
    asked: Columns | None = None,
    words: Columns | None = None,
) -> MessageBatches:
    if asked:
        fields = [
            "count",
            *(
                name
                for sample_idx in range(samples)
                for name in _sample_column_names(sample_idx)
            ),
        ]
        yield send(
            "words", _build_lookup_responses(asked, words, fields), homes.fan_out
        )


def _build_lookup_responses(
    asked: Columns, lookup_table: Columns | None, fields: list[str]
) -> Columns:
    """Return `fields` for each requested key, addressed to the requesting block. Missing keys get zeros."""
    responses = {"to": asked["home"], "place": asked["place"]}
    if lookup_table is None:
        return responses | dict.fromkeys(fields, np.zeros(len(asked["key"]), np.int64))
    keys, inverse = factorize_hashes(asked["key"])
    rows = np.searchsorted(lookup_table["key"], keys)
    # Map missing keys to row -1, which selects the zero appended below.
    rows[lookup_table["key"].take(rows, mode="clip") != keys] = -1
    return responses | take_rows(
        {name: np.append(lookup_table[name], 0) for name in fields}, rows.take(inverse)
    )


@dataclass(frozen=True)
class _Predictor:
    sampler: SamplerConfig
    roots: tuple[_RootState, ...]

    def score_batch(
        self,
        _: int,
        vocabulary: Columns,
        tokens: Columns,
        texts: Columns,
        dishes: Columns,
        words: Columns,
    ) -> Iterator[pa.RecordBatch]:
        discount = self.sampler.discount
        strength = self.sampler.strength
        samples = len(self.roots)
        words, tokens, discounted_counts = (
            _sort_by_position(words),
            tokens["word"],
            np.empty(len(dishes["place"])),
        )
        contexts = _previous_tokens(tokens)
        bigrams = factorize_hashes(_bigram_keys(vocabulary["key"], tokens))[1]

        # Only the numerators vary between sweeps. Their first term is linear in the table count, so use its mean.
        customers = dishes["count"]
        discounted_counts[dishes["place"]] = customers - discount * (
            (customers > 0) + dishes["extra_tables"] / samples
        )
        backoff_terms = []
        denominators = strength + words["count"]
        log_probs = np.empty(len(tokens))
        for sample_idx, root in enumerate(self.roots):
            tables, root_customers, root_tables = (
                words[name] for name in _sample_column_names(sample_idx)
            )
            root_numerators = (
                root_customers
                - discount * root_tables
                + root.new_table_weight(self.sampler)
            )
            backoff_terms.append(
                (
                    (strength + discount * tables) / samples,
                    root_numerators / (strength + root.customers),
                )
            )
        for rows in _chunk_slices(len(tokens)):
            context = np.intp(contexts[rows])
            word = np.intp(tokens[rows])
            numerators = discounted_counts.take(bigrams[rows])
            for backoff_weights, root_probs in backoff_terms:
                numerators += backoff_weights.take(context) * root_probs.take(word)
            log_probs[rows] = np.log10(numerators / denominators.take(context))
        unigram_log_probs = np.log10(words["count"] + 1) - math.log10(
            self.roots[0].tokens + self.roots[0].words + 1
        )

        doc_offsets = lengths_to_offsets(texts["length"])[:-1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(texts["doc_id"], mask=texts["has_no_id"]),
                "n_tokens": texts["length"],
                "n_known": np.add.reduceat(
                    (words["count"] > 0)[tokens], doc_offsets, dtype=np.int64
                ),
                "unigram_log10": np.add.reduceat(
                    unigram_log_probs[tokens], doc_offsets
                ),
                "log10_probability": np.add.reduceat(log_probs, doc_offsets),
            }
        )
