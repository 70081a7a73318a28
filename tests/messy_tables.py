"""Small synthetic input tables with as many data quality issues as the schemas allow.

Low cardinality makes ties, duplicates and conflicts common. The data is skewed: one product-outlet
pair accounts for a third of the observations, and many of those are duplicates of one row.
"""

import random
from datetime import datetime, timedelta

from pricepanel.sources.schemas import SCHEMAS

MAX_AMOUNT = "99999999999999.9999"
# The last two values sort in opposite order by code point and by UTF-16 code unit.
PRODUCTS = ["1003", "873", "20", "35", "41", "", "é", "Ａ", "\U0001f48a"]
OUTLETS = ["001", "002", "003", "005", "010", "011", "012", ""]
SEGMENTS = [
    "cadena",
    "CADENA ",
    "Independiente",
    "independiente",
    " cadena",
    "CLÍNICA",
    "",
    None,
]
LIST_CODES = ["L1", "L2", "L3", "L4", "l1", ""]
PARTNER_CODES = ["P1", "P2", "P5", "L1", ""]
BARCODES = [
    "4006381333931",
    "4006381333932",
    "400638133393",
    "4006381333931\n",
    "873",
    "",
    None,
]
AMOUNTS = [
    10,
    10,
    10,
    10,
    12.5,
    12.5,
    7.5,
    11,
    "10.0001",
    20,
    5,
    100,
    "0.0001",
    0,
    -3,
    None,
]
PACK_PRICES = [100, 100, 133, 90, "120.5", 0, -5, None]
YEARS = [2019, 2020, 2020, 2020, 2021, 2021, 2022, None]
MONTHS = [*range(14), None]

FEED_LINES = [
    "product_id|outlet_id|amount|observed_at",
    " product_id |a|b|c\r",
    "1|007|12,50|29/02/2020",
    " 1 | 007 | -0.0001 | 2021-03-14 02:30:00 \r",
    "1|2|99999999999999.9999|0001-01-01",
    "1|2|00000000000001|31/12/9999 23:59:59",
    "1|2|5|1582-10-10",
    "1|2||",
    "\t|2|1|",
    None,
    "",
    "   \r",
    "\t",
    "\r\r",
    "1|2|3",
    "1|2|3|2020-01-01|",
    "|||",
    "1| |3|2020-01-01",
    *[
        f"1|2|{invalid_amount}|"
        for invalid_amount in ("1.", ".5", "+1", "1e3", "1.23456", "٣", "1\n", "1" * 15)
    ],
    *[
        f"1|2|3|{invalid_timestamp}"
        for invalid_timestamp in (
            "2021-02-29",
            "0000-01-01",
            "01/01/0000",
            "2020-1-1",
            "31/04/2020",
            "2020-01-01 24:00:00",
            "2020-01-01 23:59:60",
            "2020-01-01T10:00:00",
            "2020-01-01  10:00:00",
            "2020-01-01\n",
            "2020-01-01\r\r",
        )
    ],
]


def generate_messy_tables(seed: int) -> dict[str, list]:
    """Generate rows for all twelve input tables in the format ``write_tables`` expects."""
    rng = random.Random(seed)
    products = [*PRODUCTS, "unknown", " 873", None]
    outlets = [*OUTLETS, "999", None]
    list_codes = [*LIST_CODES, None]
    partner_codes = [*PARTNER_CODES, None]

    def generate_rows(count: int, *domains: list) -> list[tuple]:
        sampled_rows = [tuple(map(rng.choice, domains)) for _ in range(count)]
        return sampled_rows + sampled_rows[: count // 8]

    families = ["Cadena", "Cadena", "Cadena", "cadena ", "Clínica", "Hospital", None]
    subfamilies = ["A", "A", "B", "b", "Ñ", "SANNA ", "Resto Farmacias", None]
    departments = ["Lima", "Lima", "LIMA ", " Lima", "Áncash", None]
    list_price_domains = [list_codes, YEARS, MONTHS, PACK_PRICES, PACK_PRICES]
    issue_times = [_random_timestamp(rng).isoformat() for _ in range(25)]
    revisions = [
        (n, *row)
        for n, row in enumerate(
            generate_rows(150, *list_price_domains, [0, 0, 1], issue_times)
        )
    ]
    revisions = [(*row[:6], bool(row[6]), row[7]) for row in revisions]
    return {
        "price_obs": _random_observations(rng, products, outlets),
        "outlets": list(zip([*OUTLETS, "silent"], [*SEGMENTS, "cadena"])),
        "outlet_groups": [
            ("001", "Cadena", "A", "Lima"),
            ("002", "Clínica", "Sanna", "Lima"),
            ("003", "Cadena", "B", "Lima"),
            *generate_rows(16, outlets, families, subfamilies, departments),
        ],
        "products": [
            _random_product(rng, product_id) for product_id in [*PRODUCTS, "unobserved"]
        ],
        "conditions": [(1, "Marca"), (2, "Marca"), (3, None)],
        "crosswalk": [
            ("873", "L1"),
            *generate_rows(14, [*products, "unobserved"], list_codes),
        ],
        "list_prices": [
            ("L2", 2020, 5, MAX_AMOUNT, None),
            *generate_rows(130, *list_price_domains),
        ],
        "tax_flags": generate_rows(
            90, [*products[1::2], *BARCODES], YEARS, MONTHS, [0, 1, 1, 2, None]
        ),
        "partner_codes": generate_rows(9, products, partner_codes),
        "partner_items": generate_rows(
            9, partner_codes, ["ALFAMOL 5MG", "x", "", None], [0, 1, 2, None]
        ),
        "price_feed": [
            (n, f"file{n % 3}.txt", line) for n, line in enumerate(FEED_LINES * 2)
        ],
        "list_price_revisions": revisions + revisions[:20],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample a timestamp outside June 2020.

    Values are often equal, or exactly 30 minutes or 7 days apart.
    """
    common_months = [(2020, month) for month in range(1, 13) if month != 6] + [
        (2021, 1),
        (2021, 3),
    ]
    year, month = rng.choice(common_months)
    if rng.random() < 0.15:
        year, month = 2021, rng.choice([4, 5, 12])
    start = datetime(year, month, rng.choice([1, 7, 14, 28]), 2)
    return start + timedelta(
        minutes=30 * rng.randrange(4), microseconds=rng.random() < 0.1
    )


def _random_observations(
    rng: random.Random, products: list, outlets: list
) -> list[tuple]:
    rows = []
    for _ in range(1100):
        product_outlet = (
            ("873", "001")
            if rng.random() < 0.3
            else map(rng.choice, (products, outlets))
        )
        observed_at = _random_timestamp(rng)
        received_at = observed_at + timedelta(
            hours=rng.choice([0, 1, 1, 1, 24, 25, -1, 900, 9000])
        )
        observed_at_iso = observed_at.isoformat() if rng.random() < 0.97 else None
        rows.append(
            (
                *product_outlet,
                rng.choice(AMOUNTS),
                observed_at_iso,
                received_at.isoformat(),
            )
        )
    duplicates = [("873", "001", 10, "2020-03-07T02:00", "2020-03-07T03:00")] * 60
    return [*rows, *duplicates, ("20", "003", MAX_AMOUNT, "2020-02-01", "2020-02-02")]


def _random_product(rng: random.Random, product_id: str) -> dict:
    return {
        **{
            column: rng.choice(["A", "A", 'B"', None]) for column in SCHEMAS["products"]
        },
        "product_id": product_id,
        "gtin": rng.choice(BARCODES),
        "product_name": rng.choice(["Alfamol", 'Beta "x"\nforte', None]),
        "active_ingredient": rng.choice(["Ácido x", "ÁCIDOX ", "ácido x", " ", None]),
        "strength": rng.choice(["5 mg", "5MG"]),
        "dosage_form": rng.choice(["Tableta", " tableta"]),
        "units_per_pack": (
            10 if product_id == "873" else rng.choice([10, 10, 5, 3, 0, -2, None])
        ),
        "condition_id": rng.choice([1, 2, 3, 9, None]),
    }
