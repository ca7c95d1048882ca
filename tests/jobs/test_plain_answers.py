"""Compare jobs against pure Python reference implementations that are independent of the jobs and their SQL."""

import hashlib
import math
import string
from collections import Counter, defaultdict, namedtuple
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest

from tests import awkward
from tests.support import (
    assert_same_rows,
    build_baskets,
    top_k_by_score,
    brute_force_counts,
    brute_force_lists,
    brute_force_model,
    baskets_to_pairs,
    build_neighbor_map,
    expected_stored_lists,
)

View = namedtuple("View", "message_id sent_at arrived_at customer product")

TABLES = awkward.tables()
BASKETS = dict(build_baskets(TABLES["interactions"]))
INTERACTION_PAIRS = baskets_to_pairs(BASKETS)
SHARED, AUDIENCES = brute_force_counts(INTERACTION_PAIRS)
LISTS, FALLBACK = expected_stored_lists(TABLES["stored_similarity"])
CATALOG = dict(TABLES["product_catalog"])
VALID_REQUESTS = [
    request for request in TABLES["scoring_requests"] if None not in request
]
VIEWS = {
    View(*metadata, *(field.strip(" ") for field in value.split(",")[:2]))
    for *metadata, value in TABLES["view_stream"]
    if value and "," in value
}
SESSION_GAP = timedelta(minutes=30)

EXPECTED_RESULTS = {}


def answer(function):
    EXPECTED_RESULTS[function.__name__] = function
    return function


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize(
        "run", [("awkward", job) for job in jobs], indirect=True, ids="-".join
    )


def group_by_key(entries):
    groups = defaultdict(list)
    for key, value in entries:
        groups[key].append(value)
    return groups


def to_ranked_rows(key, entries):
    return [(*key, rank, *entry) for rank, entry in enumerate(entries, 1)]


def expected_neighbor_lists(pairs, k):
    return group_by_key(
        (product, (item, score))
        for product, _, item, score in brute_force_lists(pairs, k)
    )


def recommend_from_history(basket, neighbor_lists):
    contributions = group_by_key(
        (item, (product, score))
        for product in basket
        for item, score in neighbor_lists[product]
        if item not in basket
    )
    totals = {
        item: sum(score for _, score in entries)
        for item, entries in contributions.items()
    }
    top_items = top_k_by_score(
        {item: round(total, 9) for item, total in totals.items()}, 10
    )
    return [
        (item, totals[item], top_k_by_score(dict(contributions[item]), 1)[0][0])
        for item, _ in top_items
    ]


def iter_view_transitions():
    for customer_views in group_by_key(
        (view.customer, view) for view in VIEWS if view.sent_at
    ).values():
        for first, second in pairwise(
            sorted(customer_views, key=lambda view: (view.sent_at, view.message_id))
        ):
            if (
                first.product != second.product
                and second.sent_at - first.sent_at <= SESSION_GAP
            ):
                yield first, second.product


def build_weighted_model(weights):
    dot_products = Counter()
    for basket in group_by_key(
        (customer, (product, w)) for (customer, product), w in weights.items()
    ).values():
        dot_products.update({(a, b): x * y for a, x in basket for b, y in basket})
    return [
        (a, b, dot, dot / math.sqrt(dot_products[a, a] * dot_products[b, b]))
        for (a, b), dot in dot_products.items()
        if a < b
    ]


def count_key_variants(column_index):
    to_upper = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
    keys = [
        row[column_index]
        for row in TABLES["interactions"]
        if row[column_index] is not None
    ]
    return {
        normalized_key: Counter(variants)
        for normalized_key, variants in group_by_key(
            (key.strip(" \t").translate(to_upper), key) for key in keys
        ).items()
    }


@answer
def holdout_hit_rate():
    held_out = {
        customer: min(
            basket,
            key=lambda product: hashlib.md5(
                f"{customer}|{product}".encode()
            ).hexdigest(),
        )
        for customer, basket in BASKETS.items()
        if len(basket) > 1
    }
    train_pairs = [
        (customer, product)
        for customer, product in INTERACTION_PAIRS
        if held_out.get(customer) != product
    ]
    baskets = build_baskets(train_pairs)
    neighbor_lists = expected_neighbor_lists(train_pairs, 10)
    popular = top_k_by_score(brute_force_counts(train_pairs)[1], None)
    for method in ("similarity", "popular"):
        recommendations = {
            c: (
                recommend_from_history(baskets[c], neighbor_lists)
                if method == "similarity"
                else popular
            )
            for c in held_out
        }
        for k in (1, 3, 10):
            hits = sum(
                held_out[c]
                in [item for item, *_ in recommendations[c] if item not in baskets[c]][
                    :k
                ]
                for c in held_out
            )
            yield method, k, len(held_out), hits, hits / len(held_out)


@answer
def next_view_hit_rate():
    for day, transitions in group_by_key(
        (view.sent_at.date(), (view.product, item))
        for view, item in iter_view_transitions()
    ).items():
        hits = sum(
            item in dict(LISTS.get(product, [])) for product, item in transitions
        )
        yield day, len(transitions), sum(
            product in LISTS for product, _ in transitions
        ), hits, hits / len(transitions)


@answer
def replay_requests_by_refresh():
    for day, requests in group_by_key(
        (time.date(), (request_id, product))
        for request_id, time, _, product in VALID_REQUESTS
    ).items():
        train_pairs = INTERACTION_PAIRS + [
            view[3:] for view in VIEWS if view.arrived_at.date() < day
        ]
        neighbor_lists, (_, fallback) = expected_neighbor_lists(
            train_pairs, 3
        ), expected_stored_lists(brute_force_model(train_pairs))
        for request_id, product in requests:
            yield from to_ranked_rows(
                (request_id, day), neighbor_lists.get(product, fallback)
            )


@answer
def refresh_interval_tradeoff():
    arrivals = [
        min(times)
        for pair, times in group_by_key((v[3:], v.arrived_at) for v in VIEWS).items()
        if pair not in INTERACTION_PAIRS
    ]
    for interval in (
        timedelta(seconds=seconds) for seconds in (120, 600, 3600, 21600, 86400)
    ):
        delays = [
            interval - (time - datetime(1970, 1, 1)) % interval for time in arrivals
        ]
        fallback_count = 0
        for refresh_time, products in group_by_key(
            (t - (t - datetime(1970, 1, 1)) % interval, p)
            for _, t, _, p in VALID_REQUESTS
        ).items():
            neighbors = build_neighbor_map(
                brute_force_model(
                    INTERACTION_PAIRS
                    + [view[3:] for view in VIEWS if view.arrived_at < refresh_time]
                )
            )
            fallback_count += sum(product not in neighbors for product in products)
        retrain_count = len(set(map(datetime.__add__, arrivals, delays)))
        total_delay_seconds = sum(delays, timedelta()).total_seconds()
        yield int(interval.total_seconds()), retrain_count, total_delay_seconds / len(
            delays
        ), len(VALID_REQUESTS), fallback_count


@answer
def model_drift():
    old = build_neighbor_map(TABLES["stored_similarity"])
    new = build_neighbor_map(brute_force_model(INTERACTION_PAIRS))
    for product in {*old, *new}:
        retained = old[product].keys() & new[product].keys()
        drifted_count = sum(
            round(abs(old[product][item] - new[product][item]), 9) > 0.05
            for item in retained
        )
        yield product, len(retained), len(old[product]) - len(retained), len(
            new[product]
        ) - len(retained), drifted_count


@answer
def catalog_coverage():
    recommended = {item for entries in LISTS.values() for item, _ in entries}
    for month, products in group_by_key(
        (day and day.replace(day=1), product) for product, day in CATALOG.items()
    ).items():
        lengths = Counter(len(LISTS.get(product, [])) for product in products)
        yield month, len(products), lengths[3], lengths[1] + lengths[2], lengths[
            0
        ], len(recommended & set(products))


@answer
def recommendation_exposure():
    impressions_by_item = group_by_key(
        (item, (position == 0, product not in LISTS, customer))
        for *_, customer, product in VALID_REQUESTS
        for position, (item, _) in enumerate(LISTS.get(product, FALLBACK))
    )
    for item, impressions in impressions_by_item.items():
        top_rank_flags, fallback_flags, customers = zip(*impressions)
        yield item, len(impressions), sum(top_rank_flags), sum(fallback_flags), len(
            set(customers)
        ), AUDIENCES[item]


@answer
def cold_start_demand():
    for product, customers in group_by_key(
        (product, customer) for *_, customer, product in VALID_REQUESTS
    ).items():
        if product not in LISTS:
            yield product, len(customers), len(set(customers)), product in CATALOG, any(
                product in pair for pair in SHARED
            )


@answer
def new_product_warmup():
    for product, product_views in group_by_key(
        (view.product, view) for view in VIEWS if view.product not in AUDIENCES
    ).items():
        cooccurrence_times = [
            view.arrived_at for view in product_views if view.customer in BASKETS
        ] + [
            max(view.arrived_at, other.arrived_at)
            for view in product_views
            for other in VIEWS
            if other.customer == view.customer and other.product != product
        ]
        yield product, min(view.arrived_at for view in product_views), min(
            cooccurrence_times, default=None
        ), len({v.customer for v in product_views})


@answer
def listed_product_recommendations():
    neighbors = build_neighbor_map(TABLES["stored_similarity"])
    for request_id, time, _, product in VALID_REQUESTS:
        listed_items = {
            item for item, day in CATALOG.items() if day is None or day <= time.date()
        }
        yield from to_ranked_rows(
            (request_id,),
            top_k_by_score(
                {
                    item: neighbors[product][item]
                    for item in listed_items & set(neighbors[product])
                },
                3,
            ),
        )


@answer
def merged_key_similarity():
    canonical_customers, canonical_products = (
        {
            key: top_k_by_score(variants, 1)[0][0]
            for variants in count_key_variants(idx).values()
            for key in variants
        }
        for idx in (0, 1)
    )
    return brute_force_model(
        (canonical_customers[customer], canonical_products[product])
        for customer, product in INTERACTION_PAIRS
    )


@answer
def next_view_recommendations():
    distinct_transitions = {
        (view.product, item, view.customer) for view, item in iter_view_transitions()
    }
    for product, items in group_by_key(
        transition[:2] for transition in distinct_transitions
    ).items():
        yield from to_ranked_rows((product,), top_k_by_score(Counter(items), 3))


@answer
def session_similarity():
    session_views = []
    for customer, events in group_by_key(
        (v.customer, (v.sent_at or v.arrived_at, v.product)) for v in VIEWS
    ).items():
        session_id, prev_time = 0, datetime.min
        for time, product in sorted(events):
            session_id = session_id + (time - prev_time > SESSION_GAP)
            prev_time = time
            session_views.append(((customer, session_id), product))
    return [
        (a, b, brute_force_counts(session_views)[0][a, b], similarity)
        for a, b, similarity in brute_force_model(session_views)
    ]


@answer
def view_count_similarity():
    return build_weighted_model(
        Counter(row for row in TABLES["interactions"] if None not in row)
    )


@answer
def recency_weighted_similarity():
    now = max(arrived_at for _, _, arrived_at, _ in TABLES["view_stream"])
    ages_by_pair = group_by_key(
        (view[3:], (now - view.arrived_at) / timedelta(days=1)) for view in VIEWS
    )
    model = build_weighted_model(
        {
            pair: 0.5 ** (min(ages) / 2)
            for pair, ages in ages_by_pair.items()
            if min(ages) <= 30
        }
    )
    return [(a, b, similarity) for a, b, _, similarity in model]


@answer
def association_scores():
    for pair, co_count in SHARED.items():
        for a, b in (pair, pair[::-1]) if co_count >= 2 else ():
            count_a, count_b = AUDIENCES[a], AUDIENCES[b]
            yield a, b, co_count, co_count / count_a, co_count * len(BASKETS) / (
                count_a * count_b
            ), co_count / (count_a + count_b - co_count)


@answer
def frequent_product_sets():
    itemset_counts = Counter(
        itemset
        for basket in BASKETS.values()
        for size in (2, 3, 4)
        for itemset in combinations(sorted(basket), size)
    )
    return [
        (list(products), len(products), count)
        for products, count in itemset_counts.items()
        if count >= 5
    ]


@answer
def random_walk_neighbours():
    adjacency, _ = expected_stored_lists(TABLES["stored_similarity"], 10)

    def walk(product, steps, prob):
        for item, weight in adjacency[product] if steps else ():
            next_prob = prob * weight / sum(weight for _, weight in adjacency[product])
            yield item, next_prob
            yield from walk(item, steps - 1, next_prob)

    for product in adjacency:
        expected_visits = {
            item: sum(probs)
            for item, probs in group_by_key(walk(product, 3, 1)).items()
            if item != product
        }
        top_items = top_k_by_score(
            {item: round(score, 9) for item, score in expected_visits.items()}, 10
        )
        yield from to_ranked_rows(
            (product,), [(item, expected_visits[item]) for item, _ in top_items]
        )


@answer
def customer_recommendations():
    neighbor_lists = expected_neighbor_lists(INTERACTION_PAIRS, 10)
    return [
        row
        for customer, basket in BASKETS.items()
        for row in to_ranked_rows(
            (customer,), recommend_from_history(basket, neighbor_lists)
        )
    ]


@answer
def recommend_popular_fallback():
    for request_id, *_, product in TABLES["scoring_requests"]:
        popular = [
            (item, 0.0, "popular")
            for item, _ in top_k_by_score(AUDIENCES, 4)
            if item != product
        ][:3]
        yield from to_ranked_rows(
            (request_id,),
            [(*entry, "similar") for entry in LISTS.get(product, [])] or popular,
        )


@answer
def purchase_recommendations():
    purchases = [
        (dict(TABLES["orders"]).get(order_key), part_key)
        for order_key, part_key in TABLES["lineitem"]
    ]
    return brute_force_lists(
        [tuple(map(str, pair)) for pair in purchases if None not in pair], 3
    )


@answer
def customer_baskets():
    return [
        (customer, sorted(basket), len(basket)) for customer, basket in BASKETS.items()
    ]


@answer
def product_norms():
    return [
        (product, customer_count, math.sqrt(customer_count))
        for product, customer_count in AUDIENCES.items()
    ]


@answer
def replay_stream_lines():
    for (message_id, *_, value), delivery_count in Counter(
        TABLES["view_stream"]
    ).items():
        fields = (
            [] if value is None else [field.strip(" ") for field in value.split(",")]
        )
        status = ["null_value", "no_product", "ok", "extra_fields"][min(len(fields), 3)]
        has_empty_key = len(fields) > 1 and "" in fields[:2]
        yield message_id, *[*fields, None, None][:2], (
            "empty_key" if has_empty_key else status
        ), delivery_count


@answer
def key_variant_audit():
    for column_index, key_type in enumerate(["customer", "product"]):
        for normalized_key, variants in count_key_variants(column_index).items():
            if len(variants) > 1:
                yield key_type, normalized_key, len(
                    variants
                ), variants.total(), top_k_by_score(variants, 1)[0][
                    0
                ], variants.total() - max(
                    variants.values()
                )


@answer
def basket_cost_profile():
    for bucket, sizes in group_by_key(
        (2 ** int(math.log2(len(basket))), len(basket)) for basket in BASKETS.values()
    ).items():
        pair_count = sum(math.comb(size, 2) for size in sizes)
        yield bucket, len(sizes), sum(sizes), max(
            sizes
        ), pair_count, pair_count / SHARED.total()


# Indices are assigned in sorted key order.
KEY_INDEX = {
    key_type: {key: idx for idx, key in enumerate(sorted(keys))}
    for key_type, keys in (("customer", BASKETS), ("product", AUDIENCES))
}


@answer
def key_dictionaries():
    return [
        (key_type, *entry)
        for key_type, index in KEY_INDEX.items()
        for entry in index.items()
    ]


@answer
def extend_dictionaries():
    for key_type, index in KEY_INDEX.items():
        for idx, key in enumerate(
            [*index, *sorted({getattr(view, key_type) for view in VIEWS} - set(index))]
        ):
            yield key_type, key, key not in index, index.get(key), idx


@answer
def encode_interactions():
    return [
        (
            customer,
            product,
            KEY_INDEX["customer"][customer],
            KEY_INDEX["product"][product],
            1.0,
        )
        for customer, product in INTERACTION_PAIRS
    ]


@answer
def decode_similarity_entries():
    return [
        (a, b, KEY_INDEX["product"][a], KEY_INDEX["product"][b], similarity)
        for a, b, similarity in brute_force_model(INTERACTION_PAIRS)
    ]


@parametrize_jobs(*EXPECTED_RESULTS)
def test_job_matches_python_reference(run):
    assert run.rows
    assert_same_rows(run.rows, list(EXPECTED_RESULTS[run.job]()))


@pytest.mark.parametrize(
    "run", [("sf0.01", "similarity_without_crawlers")], indirect=True, ids="-".join
)
def test_crawlers_are_excluded_and_written_with_product_counts(run):
    baskets = build_baskets(run.sql("SELECT customer, product FROM interactions"))
    crawlers = [
        (customer, len(baskets.pop(customer)))
        for customer in list(baskets)
        if len(baskets[customer]) > 200
    ]
    assert crawlers and sorted(run.stored("crawlers-*/*/*.parquet")) == sorted(crawlers)
    assert_same_rows(run.rows, brute_force_model(baskets_to_pairs(baskets)))


@parametrize_jobs("replay_stream_lines")
def test_malformed_messages_are_quarantined_with_raw_value(run):
    expected = {
        (message_id, value)
        for message_id, *_, value in TABLES["view_stream"]
        if "," not in (value or "")
    }
    assert_same_rows(
        [row[:2] for row in run.stored("quarantined_messages-*/*/*.parquet")],
        list(expected),
    )
