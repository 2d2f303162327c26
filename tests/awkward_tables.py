"""Generate small test tables with a high proportion of edge cases.

All names, phone numbers and malformed strings are synthetic. Values are sampled from small pools
to produce duplicate keys, ties and skew: one phone and one customer account for a third of the rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from forecourt import schema

SHARED_PHONE = "+1-000-0001"

VALID_CAR_DESCRIPTIONS = [
    "Aa Bb, red",
    "Aa Bb, teal",
    "Aa Cc 2, red",
    "Éa Dd, deep navy",
    "Zz Ff, red",
    "New Gg, mauve",
]
EDGE_CASE_CAR_DESCRIPTIONS = [
    *[
        "",
        " ",
        "  ",
        ",",
        "Aa",
        "Aa Bb",
        "Aa Bb,red",
        "Aa  Bb, red",
        " Aa Bb, red",
        "Aa Bb, red ",
    ],
    *[
        "Aa Bb, red, used",
        "Aa\tBb, red",
        "Aa Bb,\tred",
        "Aa\u00a0Bb, red",
        "Aa B\nb, red",
        "aa Bb, RED",
    ],
    *[
        "E\u0301a Dd, red",
        "Ab Bb, rde",
        "Lost Hh, teal",
        "𠬽 𠬽, 𠬽",
        "Aa Bb, ",
        "Unheard Of, purple",
    ],
    f"Aa {'m' * 99}, red",
    f"Aa {'m' * 100}, red",
    f"Aa Pad,{' ' * 110}red",
    f"{'long ' * 600}, red",
]
NAMES = [
    *[
        "Ann Bo",
        "ann bo",
        "Bo, Ann",
        "Ann Bo ",
        "Ann Bö",
        "Ann Bo\u0308",
        "",
        " ",
        "Иво Ли",
        "김 이",
    ],
    *[
        'Cy "C" D\\',
        "Ed\r\nFa",
        "Gil Ho",
        "Gill Ho",
        "Ida Jo",
        "𠬽" * 100,
        "n" * 101,
        "Pad" + " " * 120,
    ],
]
PHONES = [
    *[
        "+1-000-0002",
        "+1 (000) 0002",
        "+1-000-0002 x12",
        "1-000-0002X9",
        " +1-000-0003",
        "+10000004",
    ],
    *[
        "+49-000-5",
        "+490005",
        "+292.000.6",
        "+7",
        "+",
        "",
        "not given",
        "+٤٩-٥",
        "+2-000-8\nx\n1",
    ],
    "+3-" + "7" * 48,
    "+3-000-9" + " " * 50,
    *(f"+8-000-{n}" for n in range(10, 25)),
]
PRICES = [
    "0.01",
    "0.02",
    "100.00",
    "100.01",
    "300.00",
    "300.01",
    "33.33",
    "19999.99",
    "9999999.99",
]
EDGE_CASE_PRICES = ["0.00", "-0.01", "-100.02", "10000000.00", "99999999.99"]
DISCOUNTS = [
    "0.0",
    "0.0",
    "0.0",
    "5.0",
    "12.5",
    "20.0",
    "60.0",
    "99.9",
    "-0.1",
    "-99.9",
]
CONSUMPTIONS = [None, None, "0.0", "5.5", "999.9"]
ORIGINS = [None, "", "Unknown", "Northia", "northia", "Southia"]
DAYS = [
    *[
        date(2020, 2, 29),
        date(2021, 6, 1),
        date(2021, 12, 31),
        date(2022, 1, 1),
        date(2022, 1, 31),
    ],
    *[
        date(2022, 6, 1),
        date(2022, 12, 31),
        date(2023, 1, 1),
        date(2023, 6, 15),
        date(2024, 1, 1),
    ],
]
LOAD_TIMES = [
    None,
    datetime(2023, 1, 1),
    datetime(2023, 1, 1, 0, 0, 0, 1),
    datetime(2024, 1, 1),
]

ID_STRINGS = [
    None,
    "",
    " 7 ",
    "007",
    "+7",
    "-7",
    "7.0",
    "7\n",
    "\t7",
    "７",
    "1e3",
    str(2**63 - 1),
    str(2**63),
]
NUMBER_STRINGS = [
    *[
        None,
        "",
        "  ",
        "5",
        " 5 ",
        "5.",
        ".5",
        ".",
        "-.05",
        "+0.05",
        "0.049",
        "1.005",
        "5,5",
        "5%",
        "1e2",
    ],
    *[
        "99.94",
        "99.95",
        "999.95",
        "99999999.994",
        "99999999.995",
        "9" * 45,
        "1.2.3",
        "NaN",
        "５",
        "5\n",
    ],
]
DATE_STRINGS = [
    *[
        None,
        "",
        " 2022-01-15 ",
        "2020-02-29",
        "2021-02-29",
        "2022-1-5",
        "2022-06",
        "15.01.2022",
    ],
    *[
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2022-13-01",
        "2022-01-15T00:00",
    ],
]


def generate_edge_case_tables(seed: int = 7) -> dict[schema.Table, list[tuple]]:
    rng = Random(seed)
    sale_ids = [-5, *range(1, 400, 2), 2**40, 2**40 + 1]
    tables = {
        schema.RAW_SALES: [
            _generate_sale(rng, sale_id)
            for sale_id in rng.sample(sale_ids, len(sale_ids))
        ],
        schema.SALE_FEED: _generate_sale_feed(rng),
        schema.SALE_TEXTS: _generate_text_sales(rng),
        **_build_reference_lists(),
        **_warehouse(rng),
    }
    return tables | {
        schema.SALE_FIXES: _generate_sale_fixes(rng, tables[schema.SALE_FEED])
    }


def _generate_sale(rng: Random, sale_id: int) -> tuple:
    return (
        sale_id,
        rng.choice(
            EDGE_CASE_CAR_DESCRIPTIONS if rng.random() < 0.4 else VALID_CAR_DESCRIPTIONS
        ),
        rng.choice(CONSUMPTIONS),
        rng.choice(EDGE_CASE_PRICES if rng.random() < 0.15 else PRICES),
        rng.choice(DAYS),
        "Fleet Ltd" if rng.random() < 0.3 else rng.choice(NAMES),
        SHARED_PHONE if rng.random() < 0.35 else rng.choice(PHONES),
        rng.choice(DISCOUNTS),
        rng.choice(ORIGINS),
    )


def _generate_sale_feed(rng: Random) -> list[tuple]:
    """Generate a feed with resent sales, exact duplicates, nulls and out-of-order batch IDs."""
    lines = []
    for batch_index, batch_id in enumerate(rng.sample(range(30), 30)):
        day = datetime.combine(rng.choice(DAYS), datetime.min.time())
        received_at = day + timedelta(
            days=rng.choice([0, 7, 8, 9]), microseconds=-rng.randint(0, 1)
        )
        for line_index in range(rng.randint(1, 12)):
            sale = list(_generate_sale(rng, rng.randint(340, 480)))
            if rng.random() < 0.08:
                sale[rng.randrange(len(sale))] = sale[rng.randrange(len(sale))] = None
            lines += [
                (batch_index * 2**34 + line_index, batch_id, received_at, *sale)
            ] * rng.choice([1, 1, 1, 3])
    return rng.sample(lines, len(lines))


def _generate_sale_fixes(rng: Random, feed: list[tuple]) -> list[tuple]:
    """Generate conflicting partial fixes, mostly for lines with nulls, plus one for a nonexistent line."""
    line_ids = [
        line[0]
        for line in feed
        for _ in range(rng.randint(0, 3) if None in line else rng.randint(0, 1))
    ]
    fixes = [
        (
            line_id,
            *(
                value if rng.random() < 0.6 else None
                for value in _generate_sale(rng, rng.randint(380, 520))
            ),
        )
        for line_id in [-1, *line_ids]
    ]
    return [
        (fix_id, *fix)
        for fix_id, fix in zip(rng.sample(range(len(fixes)), len(fixes)), fixes)
    ]


def _generate_text_sales(rng: Random) -> list[tuple]:
    """Generate valid rows, then replace one value in each with a parsing edge case."""
    edge_cases_by_column = {
        0: ID_STRINGS,
        2: NUMBER_STRINGS,
        3: NUMBER_STRINGS,
        4: DATE_STRINGS,
        5: [None],
        7: NUMBER_STRINGS,
    }
    rows = []
    for column_index, texts in edge_cases_by_column.items():
        for text in texts:
            sale = list(_generate_sale(rng, 100 + len(rows)))
            sale[column_index] = text
            rows.append((len(rows), *sale))
    return rows


def _build_reference_lists() -> dict[schema.Table, list[tuple]]:
    countries = [
        "Northia",
        "Newland",
        None,
        "Northia",
        "northia",
        "",
        "c" * 51,
        "Wide" + " " * 60,
    ]
    colors = [
        "red",
        "mauve",
        "deep navy",
        "red",
        None,
        "Red",
        "c" * 30,
        "c" * 31,
        "red" + " " * 30,
        "",
    ]
    brands = [
        *[
            ("New", "Atlantis"),
            ("New", "Newland"),
            ("New", "Northia"),
            ("Aa", "northia"),
            ("Aa", "Northia"),
        ],
        *[
            ("Éa", "Newland"),
            ("Zz", None),
            (None, "Northia"),
            (None, None),
            ("b" * 51, "Northia"),
        ],
        *[("Roomy" + " " * 50, "Southia"), ("", ""), ("Two Words", "Northia")],
    ]
    return {
        schema.COUNTRY_LIST: list(enumerate(countries)),
        schema.COLOR_LIST: [(n * 1000, name) for n, name in enumerate(colors)],
        schema.BRAND_LIST: [(n, *entry) for n, entry in enumerate(brands)],
    }


def _warehouse(rng: Random) -> dict[schema.Table, list[tuple]]:
    """Generate warehouse tables with duplicate natural keys, orphans, unreferenced rows and duplicate facts."""
    brands = [
        (2, "Aa", 1),
        (4, "Aa", 4),
        (5, "Éa", 3),
        (6, "Lost", 50),
        (7, "", 4),
        (8, "Lost", 9),
    ]
    models = [
        *[
            (1, 2, "Bb,", None),
            (2, 2, "Bb,", "5.5"),
            (3, 4, "Bb,", "1.0"),
            (4, 2, " Bb , deep", "0.0"),
        ],
        *[
            (5, 5, "Dd, deep", "7.0"),
            (6, 2, "", None),
            (7, 99, "Orphan,", None),
            (8, 6, "Hh,", "3.0"),
        ],
        *[(9, 7, "Aa Bb,", "3.0"), (10, 8, "Unsold,", None), (11, 2, ",", "2.0")],
    ]
    phones = [SHARED_PHONE, *PHONES[:16], SHARED_PHONE, *PHONES[20:26]]
    sales = [
        (
            1 if rng.random() < 0.35 else rng.randint(4, len(phones) + 2),
            rng.choice([1, 1, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 11, 77]),
            rng.choice([1, 2, 3, 4, 66]),
            rng.choice(EDGE_CASE_PRICES if rng.random() < 0.1 else PRICES),
            rng.choice(DAYS),
            rng.choice(DISCOUNTS),
        )
        for _ in range(150)
    ]
    tables = {
        schema.COUNTRIES: [
            (3, "Northia"),
            (1, "Northia"),
            (4, "Southia"),
            (9, "Idleland"),
        ],
        schema.BRANDS: brands,
        schema.MODELS: models,
        schema.COLORS: [
            (1, "red"),
            (2, "red"),
            (3, "teal"),
            (4, "deep navy"),
            (5, "Écru"),
            (6, "rod"),
        ],
        schema.CUSTOMERS: [
            (n, rng.choice(NAMES), phone) for n, phone in enumerate(phones, 1)
        ],
        schema.FACTS: [
            (2**33 - 3 * n, *sale)
            for n, sale in enumerate(sales + sales[:20] + sales[:8])
        ],
    }
    return {
        table: [(*row, rng.choice(LOAD_TIMES)) for row in rows]
        for table, rows in tables.items()
    }
