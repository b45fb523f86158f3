"""Raw test records. All names, IDs and corrupted values are synthetic."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spendlens import schemas
from spendlens.settings import CATEGORIES, DEFAULTS

_ARROW_TYPES = {
    "string": "string",
    "int": "int32",
    "bigint": "int64",
    "double": "float64",
    "date": "date32",
}

EDGE_CASE_TEXTS = (
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "",
    "दुकान 🛒",
    "#1 ${x}",
    "it's",
    None,
)
INVALID_DATES = (
    None,
    "",
    "2026-02-30",
    "2026",
    "17/03/2026",
    " 2026-01-05",
    "2026-01-05\n",
    "0000-01-01",
    "2026-01-05T10",
)


def customer(customer_id="C1", row_seq=1, **values) -> dict:
    return {
        "customer_id": customer_id,
        "row_seq": row_seq,
        "city": "Hometown",
        "income_band": "Mid",
        **values,
    }


def merchant(merchant_id="M1", category="Dining", **values) -> dict:
    return {
        "merchant_id": merchant_id,
        "merchant_name": f"Shop {merchant_id}",
        "category": category,
        **values,
    }


def campaign(campaign_id="K1", **values) -> dict:
    defaults = {
        "campaign_category": "Dining",
        "merchant_id": "M1",
        "start_date": "2026-01-01",
        "end_date": "2026-01-31",
    }
    return {"campaign_id": campaign_id, **defaults, **values}


def transaction(row_seq: int, day="2026-01-10", amount=100.0, **values) -> dict:
    defaults = {
        "transaction_id": f"T{row_seq}",
        "customer_id": "C1",
        "merchant_id": "M1",
        "city": "Shoptown",
    }
    load_metadata = {"row_seq": row_seq, "load_date": date(2026, 1, 11)}
    return {
        **defaults,
        "transaction_date": day,
        "transaction_amount": amount,
        **load_metadata,
        **values,
    }


def interaction(row_seq: int, flags=(1, 1, 1, 1), day="2026-01-10", **values) -> dict:
    defaults = {
        "interaction_id": f"I{row_seq}",
        "customer_id": "C1",
        "campaign_id": "K1",
    }
    stages = dict(
        zip(("impression", "click", "engaged", "redeemed"), flags, strict=True)
    )
    return {
        **defaults,
        **stages,
        "interaction_date": day,
        "row_seq": row_seq,
        "load_date": date(2026, 1, 11),
        **values,
    }


def arrow_table(name: str, records: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table for a dataset or side table, filling omitted columns with null."""
    ddl = schemas.SIDE_TABLES.get(name) or schemas.raw_schema(name)
    fields = (column.split() for column in ddl.split(", "))
    return pa.Table.from_pylist(
        list(records),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def write_folder(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping]], side_tables: bool = True
) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Any missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in (*schemas.DATASETS, *(schemas.SIDE_TABLES if side_tables else ())):
        file_name = (
            f"raw_{name}.parquet" if name in schemas.DATASETS else f"{name}.parquet"
        )
        pq.write_table(arrow_table(name, tables.get(name, [])), data_dir / file_name)
    return str(data_dir)


def with_default_tables(**tables: Sequence[Mapping]) -> dict[str, Sequence[Mapping]]:
    """Fill in missing tables with the default customer, merchant and campaign, and empty fact tables."""
    dimensions = {
        "customers": [customer()],
        "merchants": [merchant()],
        "campaigns": [campaign()],
    }
    return {**dimensions, "transactions": [], "campaign_interactions": [], **tables}


def generate_skewed_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate raw tables with about 2,000 purchases, skewed toward one customer, merchant, campaign and record ID."""
    rng = random.Random(seed)

    def maybe_replace(value, *replacements, probability=0.06):
        return rng.choice(replacements) if rng.random() < probability else value

    def sample_skewed_id(ids):
        return ids[0] if rng.random() < 0.33 else rng.choice(ids)

    def sample_date() -> date:
        return DEFAULTS.start + timedelta(days=rng.randrange(-3, 368))

    def format_raw_date(day: date) -> str | None:
        return maybe_replace(
            day.isoformat(),
            f"{day.year}-{day.month}-{day.day}",
            "0001-01-01",
            *INVALID_DATES,
        )

    customer_ids = [f"C{i:03d}" for i in range(88)] + ["O'Neil \\ ${x}", "ग्राहक🙂", ""]
    merchant_ids = [f"M{i:02d}" for i in range(30)]
    campaign_ids = [f"K{i:02d}" for i in range(14)]
    income_bands = ("Low", "Mid", "High", "high", None)
    customers = [
        customer(
            key,
            row_seq,
            city=maybe_replace(f"City {row_seq}", None, probability=0.2),
            income_band=rng.choice(income_bands),
        )
        | {
            "customer_since": format_raw_date(sample_date()),
            "account_type": rng.choice(EDGE_CASE_TEXTS),
        }
        for row_seq, key in enumerate(
            [*customer_ids, "Idle 1", "Idle 2", *rng.choices(customer_ids[:5], k=40)]
        )
    ]
    raw_categories = (
        *CATEGORIES,
        "\u00a0FUEL\t",
        "shoping",
        "Diningg ",
        "Fuel & More",
        "",
        None,
    )
    merchants = [
        merchant(
            key,
            rng.choice(raw_categories),
            merchant_name=rng.choice(EDGE_CASE_TEXTS),
            onboard_date=format_raw_date(sample_date()),
        )
        for key in [*merchant_ids, "Unvisited"]
    ]
    campaigns = []
    for key in [*campaign_ids, "Never ran"]:
        start = sample_date()
        attributes = {
            "campaign_name": rng.choice(EDGE_CASE_TEXTS),
            "campaign_category": rng.choice(
                ("Dining", "Dining", "Fuel", "Fuel", "Unknown", "fuel", None)
            ),
            "merchant_id": rng.choice([*merchant_ids, None]),
            "start_date": format_raw_date(start),
            "end_date": maybe_replace(
                format_raw_date(start + timedelta(days=rng.randrange(-10, 200))),
                "9999-12-31",
                probability=0.2,
            ),
            "discount_type": rng.choice(("Percentage", "Percentage", "Flat", None)),
            "discount_value": rng.choice((7.5, 12.345, 100.0, math.nan, 1e17, None)),
            "channel": rng.choice(("App", "Web", None)),
        }
        campaigns.append(campaign(key, **attributes))

    transactions, interactions = [], []
    for row_seq, day in enumerate(sorted(sample_date() for _ in range(3000))):
        load_metadata = {"load_date": DEFAULTS.start + timedelta(days=row_seq // 8)}
        foreign_keys = {
            "customer_id": maybe_replace(
                sample_skewed_id(customer_ids[: 91 - row_seq // 100]),
                "Stranger",
                "c000",
                probability=0.02,
            ),
            "campaign_id": maybe_replace(sample_skewed_id(campaign_ids), "K99", None),
        }
        amount = round(rng.lognormvariate(6, 0.7), rng.choice((-1, 2, 3)))
        transactions.append(
            transaction(
                row_seq,
                format_raw_date(day),
                maybe_replace(
                    amount, 0.0, -0.001, -5.0, math.nan, None, 1e16, 9e4, 2e6, 1.005
                ),
            )
            | foreign_keys
            | load_metadata
            | {
                "transaction_id": maybe_replace(
                    f"T{row_seq}",
                    "T5",
                    "T5",
                    "T5",
                    f"T{rng.randrange(3000)}",
                    probability=0.3,
                ),
                "merchant_id": maybe_replace(
                    sample_skewed_id(merchant_ids), None, "M00 ", probability=0.02
                ),
                "campaign_id": maybe_replace(
                    None, foreign_keys["campaign_id"], probability=0.4
                ),
                "city": maybe_replace(
                    "Shoptown", *EDGE_CASE_TEXTS, None, None, probability=0.2
                ),
                "discount_amount": maybe_replace(
                    round(rng.uniform(0, 150), 3), None, math.nan, -3.0, math.inf
                ),
            }
        )
        stage_probabilities = (0.95, 0.8, 0.8, 0.3 + 0.3 * (day.month % 2))
        flags = [
            maybe_replace(int(rng.random() < probability), None, 2)
            for probability in stage_probabilities
        ]
        interactions.append(
            interaction(
                row_seq,
                flags,
                format_raw_date(day - timedelta(days=rng.randrange(10))),
                **foreign_keys,
                **load_metadata,
            )
            | {
                "interaction_id": maybe_replace(
                    f"I{row_seq}", "I5", f"I{rng.randrange(3000)}", probability=0.2
                ),
                "channel": rng.choice(("App", "Web", "Web ", None)),
            }
        )
    for records in (transactions, interactions):
        records += rng.choices(records, k=150)
        rng.shuffle(records)

    defect_types = ("missing_value", "duplicate_row", "bad_date", "wrong_channel")
    defect_log = [
        {
            "dataset": "transactions",
            "defect_type": rng.choice(defect_types),
            "record_key": f"T{rng.randrange(200)}",
        }
        for _ in range(300)
    ]

    def sample_trial_fields(day: str) -> dict:
        customer_id = maybe_replace(sample_skewed_id(customer_ids), "Stranger", None)
        return {
            "customer_id": customer_id,
            day: maybe_replace(
                date(1969, 12, 1) + timedelta(days=rng.randrange(60)), None
            ),
        }

    assignments = [
        {"assignment_id": assignment_id, **sample_trial_fields("start_date")}
        | {
            "campaign_id": maybe_replace(
                sample_skewed_id(campaign_ids[: 14 - min(assignment_id // 4, 11)]),
                "K99",
                None,
            )
        }
        | {"arm": maybe_replace(rng.choice(("Offer", "Control")), "offer", None)}
        for assignment_id in range(400)
    ]
    trial_purchases = [
        {"purchase_id": purchase_id, **sample_trial_fields("purchase_date")}
        | {
            "amount": maybe_replace(
                round(rng.uniform(0, 900), 3),
                0.0,
                -0.001,
                math.nan,
                None,
                1e16,
                1.005,
                probability=0.2,
            )
        }
        | {
            "discount_amount": maybe_replace(
                rng.choice((0.0, 12.345)),
                -1.0,
                math.nan,
                None,
                math.inf,
                probability=0.2,
            )
        }
        for purchase_id in range(500)
    ]
    return {
        "customers": customers,
        "merchants": merchants,
        "campaigns": campaigns,
        "transactions": transactions,
        "campaign_interactions": interactions,
        "defect_log": defect_log,
        "trial_assignments": assignments,
        "trial_purchases": trial_purchases + trial_purchases[:40],
    }
