"""Small synthetic input tables with deliberately dirty and skewed rows."""

import random
from datetime import date, datetime, timedelta

from tests.support import EDGE_CASE_KEYS, make_skewed_interactions

PRODUCT_IDS = [f"P{number}" for number in range(36)] + EDGE_CASE_KEYS + ["P7001"]
CUSTOMER_IDS = [f"C{number}" for number in range(8)] + ["", "c1", "newcomer"]

HISTORY_FILES = {
    "month=1/plain.csv": [
        "customer,product",
        "C1,P1",
        "C1,P2",
        "C1,P2",
        "",
        "C2,P1",
        "customer,product",
        "C2",
    ],
    "month=1/swapped.csv": [
        "",
        " \t",
        "PRODUCT,Customer",
        "P3,C1",
        "P3, C2 ",
        ",C3",
        "P1,C3,promo,1",
        "P2,C3",
    ],
    "month=2/quoted.csv": [
        '"customer","a,b","product"',
        '"C4",x,"P1,XL"',
        '"C4",,"say \\"hi\\""',
        '"",x,"P1"',
        ",,",
    ],
    "month=2/other.csv": ["account,sku", "customer,product", "C5,P5"],
    "month=2/padded.csv": ["customer, product", "C5,P5"],
    "_größe/[1].csv.gz": [
        "customer,product",
        "#C6,P1",
        "#C6,\U0001f9e6",
        "\u00a0",
        "C7,back\\slash",
    ],
    "header-only.csv": ["product,customer"],
    "blank.csv": ["", "  "],
}

QUERIES = [
    *(
        "customer=C1&product=P1",
        "product=P2&customer=",
        "customer=C1&product=unknown",
        "customer=C1&product=",
    ),
    *(
        "customer=a&customer=b&product=P1&product",
        "Customer=C1&product=P1",
        "customer=C1",
        "=x&&a=b=c",
        "",
        None,
    ),
    *(
        "customer%3DC1%26product%3dP3",
        "customer=a+b&product=%C3%A9",
        "customer=%E8me&product=50%25",
    ),
    *(
        "customer=C1&product=P1&q=%zz",
        "customer=C1&product=P1%",
        "customer=%-0&product=P1",
        "q=%2541",
    ),
    *(
        "customer=a%0Ab&product=P1%0A",
        "x=%0Acustomer=C1&product=P1",
        "customer=%E2%82&product=%F0%9F%A7%A6",
    ),
]

MALFORMED_MESSAGES = [
    None,
    "",
    "C1",
    "C1,",
    ",P1",
    ",",
    " C1 , P2 ",
    "C1,P3,extra",
    '"C1","P4"',
    "C1,\u00a0P1",
]

PROPERTIES = [
    *(
        '{"k": 9}',
        '{"k": 10}',
        '{"k": "9"}',
        '{"k": "P\\u00e9"}',
        '{"k": ""}',
        ' {"a": {"k": 1}, "k": -3} ',
    ),
    *(
        '{"k": null}',
        '{"K": 1}',
        '{"k": 1',
        "{'k': 2}",
        '{"k": 4} x',
        '[{"k": 5}]',
        "",
        None,
    ),
]


def tables(seed=1):
    rng = random.Random(seed)

    def random_timestamp():
        """Return a timestamp on a ten-minute grid, so that ties and gaps of exactly 30 minutes are common."""
        start = rng.choice(
            [
                datetime(2025, 3, 6, 23),
                datetime(2025, 3, 7, 23),
                datetime(2025, 3, 9, 1, 30),
            ]
        )
        return start + timedelta(minutes=10 * rng.randrange(12))

    def random_product():
        return rng.choice(PRODUCT_IDS[:5] if rng.random() < 0.6 else PRODUCT_IDS)

    messages = []
    for message_id, value in enumerate(
        [f"{rng.choice(CUSTOMER_IDS)},{random_product()}" for _ in range(300)]
        + MALFORMED_MESSAGES
    ):
        arrived_at = random_timestamp()
        sent_at = rng.choice(
            [
                None,
                random_timestamp(),
                arrived_at,
                arrived_at,
                arrived_at - timedelta(seconds=120),
            ]
        )
        messages.append((message_id, sent_at, arrived_at, value))
    messages += [
        (-1, None, datetime(2025, 1, 1), "C1,ancient"),
        (-2, None, random_timestamp(), "hermit,solitary"),
    ]

    request_log = [
        (n, random_timestamp(), "GET", query) for n, query in enumerate(QUERIES)
    ]
    request_log += [
        (-n, random_timestamp(), method, QUERIES[0])
        for n, method in enumerate(["POST", "get", None], 1)
    ]

    product_pairs = {
        frozenset((random_product(), random_product())) for _ in range(150)
    } | {frozenset(("P0", p)) for p in PRODUCT_IDS[:30]}
    scores = [0.5, 0.5, 0.5000000000000001, 0.25, 0.89, 1.0, 0.001, 0.0005, 1.25e-7]
    model = [
        (*rng.sample(pair, 2), rng.choice(scores))
        for pair in sorted(map(sorted, product_pairs))
        if len(pair) == 2
    ]

    return {
        "interactions": make_skewed_interactions(seed),
        "stored_similarity": model,
        "history_lines": [
            (path, n, line)
            for path, lines in HISTORY_FILES.items()
            for n, line in enumerate(lines, 1)
        ],
        "view_stream": messages + messages[:20] + messages[:1] * 30,
        "request_log": request_log + request_log[:5],
        "scoring_requests": [
            (
                n,
                random_timestamp(),
                rng.choice([*CUSTOMER_IDS, None]),
                rng.choice([random_product()] * 8 + ["unshared", None]),
            )
            for n in range(200)
        ],
        "product_catalog": [
            (product, rng.choice([None, date(2024, 1, 31), date(2024, 2, 1)]))
            for product in PRODUCT_IDS[2:] + ["unviewed"]
        ],
        "orders": [(n, rng.choice([*range(8), None])) for n in range(30)],
        "lineitem": [
            (rng.randrange(33), rng.choice([*range(5, 15), None])) for _ in range(90)
        ],
        "events": [
            (
                rng.choice([1, 2, 3, None]),
                rng.choice(["view", "click", "View", None]),
                rng.choice(PROPERTIES),
            )
            for _ in range(200)
        ],
        "erasure_requests": [
            (n, random_timestamp(), customer)
            for n, customer in enumerate(["C1", "C1", "", None, "c2", "unknown"])
        ],
        "model_versions": [
            (date(2025, 3, day), *pair)
            for day, pairs in enumerate(
                [
                    [("P1", "P1", 0.5)],
                    model,
                    model[:5],
                    model[1:],
                    [*model, ("X", "Y", 2.0)],
                ],
                3,
            )
            for pair in pairs
        ],
    }
