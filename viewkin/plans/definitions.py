"""Shared SQL fragments for the reference queries that define each job's expected output.

The queries use the DuckDB dialect. They favour clarity over scalability and share no code with the
jobs, which the tests compare against them. Each block defines one or more CTEs for a `WITH` clause.
"""

# All stream messages parsed into customer and product, and the subset that are valid views.
VIEWS_CTE = """
messages AS (
    SELECT *, trim(string_split(value, ',')[1], ' ') AS customer, trim(string_split(value, ',')[2], ' ') AS product
    FROM view_stream),
views AS (SELECT * FROM messages WHERE product IS NOT NULL)"""

ALL_INTERACTIONS_SUBQUERY = "(SELECT customer, product FROM interactions UNION ALL SELECT customer, product FROM views)"

# Non-blank CSV lines split into fields, each file's header, and the records of files with a valid header.
HISTORY_CTE = r"""
csv_lines AS (
    SELECT path, line_no,
           [nullif(if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f), '')
            FOR f IN regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)] AS fields
    FROM history_lines WHERE NOT regexp_full_match(line, '[ \t]*')),
headers AS (
    SELECT path, line_no AS header_no,
           list_position([lower(f) FOR f IN fields], 'customer') AS customer_at,
           list_position([lower(f) FOR f IN fields], 'product') AS product_at
    FROM csv_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY path)),
history AS (
    SELECT path, fields[customer_at] AS customer, fields[product_at] AS product
    FROM csv_lines JOIN headers USING (path)
    WHERE line_no > header_no AND customer_at > 0 AND product_at > 0)"""

# A URL token is one percent-encoded UTF-8 character (possibly truncated) or a run of unescaped text.
_UTF8_CONTINUATION_PATTERN = "(?:%[89ab].)"
_URL_TOKEN_PATTERN = f"(?i)%[cd].{_UTF8_CONTINUATION_PATTERN}?|%e.{_UTF8_CONTINUATION_PATTERN}{{0,2}}|%f[0-4]{_UTF8_CONTINUATION_PATTERN}{{0,3}}|%..|[^%]+"

# The deduplicated request log, its query parameters, and each request's keys and validation outcome.
REQUESTS_CTE = f"""
logged AS (
    SELECT DISTINCT request_id, requested_at, method,
           if(regexp_full_match(query, '(?:[^%]|%[0-9A-Fa-f]{{2}})+'),
              array_to_string([if(t[1] = '%', coalesce(try(decode(unhex(replace(t, '%', '')))), '\ufffd'), t)
                               FOR t IN regexp_extract_all(query, '{_URL_TOKEN_PATTERN}')], ''),
              '') AS decoded
    FROM request_log),
parameters AS (
    SELECT request_id, split_part(piece, '=', 1) AS name, arg_max(piece[instr(piece, '=') + 1:], place) AS value
    FROM (SELECT request_id, unnest(string_split(decoded, '&')) AS piece,
                 generate_subscripts(string_split(decoded, '&'), 1) AS place FROM logged)
    WHERE contains(piece, '=') GROUP BY ALL),
checked AS (
    SELECT l.request_id, requested_at, c.value AS customer, p.value AS product,
           CASE WHEN method IS DISTINCT FROM 'GET' THEN 'bad_method' WHEN c.value IS NULL THEN 'no_customer'
                WHEN p.value IS NULL THEN 'no_product' ELSE 'ok' END AS outcome,
           if(outcome = 'ok', 200, 400) AS status,
           CASE outcome WHEN 'bad_method' THEN 'Error: Invalid request method'
                        WHEN 'no_customer' THEN 'Error: Customer is not provided'
                        WHEN 'no_product' THEN 'Error: Product is not provided' END AS error
    FROM logged l
    LEFT JOIN parameters c ON c.request_id = l.request_id AND c.name = 'customer'
    LEFT JOIN parameters p ON p.request_id = l.request_id AND p.name = 'product')"""

# Each key variant with its row count and normalized (trimmed, upper-case) form.
KEY_VARIANTS_CTE = """
spellings AS (
    SELECT kind, name, count(*) AS n,
           translate(trim(name, ' ' || chr(9)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS base
    FROM (SELECT 'customer' AS kind, customer AS name FROM interactions
          UNION ALL SELECT 'product', product FROM interactions)
    WHERE name IS NOT NULL GROUP BY kind, name)"""

# Transitions between consecutive views of different products within a session. Requires `VIEWS_CTE`.
TRANSITIONS_CTE = """
moves AS (
    SELECT *, lead(product) OVER visit AS next_product, lead(sent_at) OVER visit AS next_at
    FROM (SELECT DISTINCT message_id, customer, product, sent_at FROM views WHERE sent_at IS NOT NULL)
    WINDOW visit AS (PARTITION BY customer ORDER BY sent_at, message_id)
    QUALIFY product != next_product AND next_at <= sent_at + INTERVAL 30 MINUTES)"""

# Scoring requests with a non-null customer and product.
VALID_REQUESTS_CTE = """
asked AS (SELECT * FROM scoring_requests WHERE customer IS NOT NULL AND product IS NOT NULL)"""

# The stored model's ranked neighbours, top-3 lists and cold-start fallback list.
STORED_LISTS_CTE = """
partners AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY score DESC, item)::INT AS rank
    FROM (SELECT p1 AS product, p2 AS item, value AS score FROM stored_similarity
          UNION ALL SELECT p2, p1, value FROM stored_similarity)),
stored_lists AS (SELECT product, rank, item, score FROM partners WHERE rank <= 3),
stored_fallback AS (
    SELECT row_number() OVER (ORDER BY p1)::INT AS rank, p1 AS item, 0.0::DOUBLE AS score
    FROM stored_similarity GROUP BY p1 QUALIFY rank <= 3)"""


def cells(source: str = "interactions") -> str:
    """Build the CTEs `cells` (distinct non-null pairs in `source`) and `audiences` (customer count `n` per product)."""
    return f"""
cells AS (SELECT DISTINCT customer, product FROM {source} WHERE customer IS NOT NULL AND product IS NOT NULL),
audiences AS (SELECT product, count(*) AS n FROM cells GROUP BY product)"""


def build_model_cte(source: str = "interactions") -> str:
    """Build the CTEs for the `model` trained on `source`, its ranked `neighbours`, top-3 `lists` and `fallback`."""
    return f"""{cells(source)},
model AS (
    SELECT p1, p2, co, x.n AS n1, y.n AS n2, sqrt((co * co)::DOUBLE / (x.n * y.n)::DOUBLE) AS value
    FROM (SELECT a.product AS p1, b.product AS p2, count(*) AS co
          FROM cells a JOIN cells b ON a.customer = b.customer AND a.product < b.product GROUP BY ALL)
    JOIN audiences x ON x.product = p1 JOIN audiences y ON y.product = p2),
neighbours AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY score DESC, item)::INT AS rank
    FROM (SELECT p1 AS product, p2 AS item, co, value AS score FROM model
          UNION ALL SELECT p2, p1, co, value FROM model)),
lists AS (SELECT product, rank, item, score FROM neighbours WHERE rank <= 3),
fallback AS (
    SELECT row_number() OVER (ORDER BY p1)::INT AS rank, p1 AS item, 0.0::DOUBLE AS score
    FROM model GROUP BY p1 QUALIFY rank <= 3)"""


def build_impressions_cte(source: str, lists: str, fallback: str) -> str:
    """Build the `shown` CTE, joining each `source` row to its product's list, or to the fallback if it has none."""
    return f"""
shown AS (
    SELECT r.*, rank, item, score, false AS is_fallback FROM {source} r JOIN {lists} l ON l.product = r.product
    UNION ALL
    SELECT r.*, rank, item, score, true FROM {source} r, {fallback}
    WHERE r.product NOT IN (SELECT product FROM {lists}))"""


# Each customer's unseen items, ranked by summed cosine over the top-10 neighbours of the products
# they viewed. Requires `build_model_cte`.
HISTORY_RECOMMENDATIONS_CTE = """
from_history AS (
    SELECT *, row_number() OVER (PARTITION BY customer ORDER BY round(score, 9) DESC, item)::INT AS rank
    FROM (SELECT customer, item, sum(score) AS score, first(product ORDER BY n.score DESC, product) AS because
          FROM cells c JOIN neighbours n USING (product)
          WHERE n.rank <= 10 AND NOT EXISTS (FROM cells o WHERE o.customer = c.customer AND o.product = n.item)
          GROUP BY customer, item))"""
