"""End-to-end jobs that run the corpus operators on a directory of Parquet tables.

    documents (doc_id, text, lang, source, ...)     the corpus
    labels    (doc_id, quality, toxic)              labels for a subset of the documents
    benchmark (item_id, text)                       test items that must be excluded from training

Each job takes `(spark, data_dir)` and returns one row per document. Texts and span lists are mostly reported
as hashes. Where all or part of a result can be expressed in SQL, a reference query follows the job.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewkin.llm.decontamination import find_leaks
from viewkin.llm.documents import text_or_empty
from viewkin.llm.jaccard import JaccardJoin
from viewkin.llm.language_model import PitmanYorModel
from viewkin.llm.mixing import DomainClassifier, fit_mixture
from viewkin.llm.pseudonyms import pseudonymize
from viewkin.llm.quality import evaluate_quality
from viewkin.llm.repeats import remove_repeats
from viewkin.llm.secret_scan import PATTERNS, scan_secrets
from viewkin.llm.sharding import assign_shards, link_by_keys, longest_line
from viewkin.llm.toxicity import ToxicityModel
from viewkin.operators.joins import lookup_join

log = logging.getLogger(__name__)

# Target fraction of tokens for each language in the mixed corpus.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}

# Spark config that holds the pseudonymization key. Its name contains "secret", so Spark redacts it in logs.
PSEUDONYM_SECRET_CONF = "spark.viewkin.pseudonymSecret"
DEMO_KEY = "public key for trial runs"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of one fold in five for evaluation."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _assign_fold(5).eqNullSafe(0)
    labels = (
        read(spark, data_dir, "labels")
        .where(~held_out)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    scored = ToxicityModel.fit(lookup_join(docs, labels, "doc_id")).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        F.size("matches").alias("n_matches"),
    )


def link_related_documents(docs: DataFrame) -> DataFrame:
    """Return links between documents that have the same text or the same longest line."""
    return link_by_keys(docs, text_or_empty(), longest_line(text_or_empty()))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, keeping related documents together.

    `law` names the balancing criterion. `grown_shard` is null because changing the shard count reassigns all rows.
    """
    docs = read(spark, data_dir, "documents").withColumns(
        {
            "size": F.octet_length(text_or_empty()).cast("long") + 1,
            "text_crc32": F.crc32(text_or_empty()),
        }
    )
    sharded = assign_shards(
        docs, link_related_documents(docs), carry=["doc_id", "size", "text_crc32"]
    )
    literals = {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}
    return sharded.withColumns(literals).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def train_language_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a language classifier on the labeled documents, using their `lang` as ground truth."""
    labeled_ids = read(spark, data_dir, "labels").select("doc_id").distinct()
    examples = lookup_join(
        read(spark, data_dir, "documents").select("doc_id", "text", "lang"),
        labeled_ids,
        "doc_id",
    )
    return DomainClassifier.fit(examples.withColumnRenamed("lang", "domain"))


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates and copy counts that match `LANGUAGE_WEIGHTS` at the current corpus size."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    plan = fit_mixture(
        docs, train_language_classifier(spark, data_dir), LANGUAGE_WEIGHTS
    ).plan()
    return plan.select(
        "doc_id",
        "n_tokens",
        "domain",
        F.to_json("posteriors").alias("posteriors"),
        "rate",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor model trained on six of seven folds and an add-one unigram baseline."""
    docs = read(spark, data_dir, "documents")
    held_out = _assign_fold(7).eqNullSafe(2)
    model = PitmanYorModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "perplexity",
    )


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plaintext secrets by kind, and list the spans of all secrets, including encoded ones."""

    def format_spans(findings_col: str) -> str:
        return f"array_join(transform({findings_col}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"

    scanned = scan_secrets(read(spark, data_dir, "documents"))
    return scanned.withColumn(
        "plain", F.expr("filter(findings, f -> size(f.layers) = 0)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, f -> f.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({format_spans('plain')}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose 5-word shingles have a Jaccard similarity of at least 0.8."""
    return JaccardJoin.of(read(spark, data_dir, "documents")).components()


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
placed AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM worded),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER following AS shingle FROM placed
    WINDOW following AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(1, n - 4)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)),
reached AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in every text with pseudonyms, using the key configured in `PSEUDONYM_SECRET_CONF`."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, DEMO_KEY)
    if key == DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_SECRET_CONF,
        )
    return pseudonymize(read(spark, data_dir, "documents"), key.encode()).selectExpr(
        "doc_id",
        "text",
        "bigint(size(replaced)) AS n_replaced",
        "array_join(transform(replaced, r -> concat_ws(':', r.kind, r.start, r.end)), ',') AS spans",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence. Report removal counts and a hash of the rest."""
    return remove_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules, using `source` as its host.

    `base_failed` flags documents that are too short or too repetitive; `kept` also accounts for the other rules
    and the host.
    """
    return evaluate_quality(
        read(spark, data_dir, "documents"), carry=["doc_id"]
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repeated_words')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host_failure_rate",
    )


TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
           [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER following AS words FROM placed
    WINDOW following AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY place <= n - 7),
twice AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS words FROM twice, range(8) steps(step) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(words, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report a hash of the matched item IDs."""
    return find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_LEAKS_SQL = rf"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
placed AS (SELECT is_item, id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM worded),
windows AS MATERIALIZED (
    SELECT *, string_agg(word || ' ', '') OVER following AS words FROM placed
    WINDOW following AS (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)),
hits AS (
    SELECT d.id, d.place, i.id AS item, 10 AS width FROM windows d JOIN windows i USING (words)
    WHERE NOT d.is_item AND i.is_item AND i.place <= i.n - 9
    UNION ALL
    SELECT d.id, d.place, i.id, i.n FROM windows d JOIN windows i USING (word)
    WHERE NOT d.is_item AND i.is_item AND i.n < 10 AND i.place = 1 AND starts_with(d.words, i.words)),
found AS (
    SELECT id, count(DISTINCT place + step) AS hit, list_sort(list(DISTINCT CAST(item AS VARCHAR))) AS items
    FROM hits JOIN range(10) steps(step) ON step < width GROUP BY id)
SELECT id AS doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN found USING (id) WHERE NOT is_item"""
