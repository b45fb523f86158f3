"""Inject known defects into copies of clean tables to verify that the data quality checks detect them.

Records are ordered pseudo-randomly by a seeded hash of the primary key, and each defect type is assigned the
next contiguous range. The same data and seed therefore produce the same defects regardless of partitioning
or row order. One defect can mask another only when the table is too small for disjoint ranges.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlens import schemas
from spendlens.functions.literals import literal, literal_list
from spendlens.operators.frames import combine_single_rows, summarise
from spendlens.operators.ranking import compute_order_statistics
from spendlens.schemas import CUSTOMERS, MERCHANTS, TRANSACTIONS
from spendlens.settings import DEFAULTS, Settings

WHOLE_ROW = "(all)"
EXTREME_AMOUNTS = range(50_000, 150_000)


@dataclass(frozen=True)
class Defect:
    """Specification of a defect to inject.

    Attributes:
        defect_type: The name recorded in the defect log.
        column: The column to corrupt, or ``WHOLE_ROW`` to duplicate the record.
        records: How many records to affect: a count, or a fraction of the table. A positive fraction is
            rounded down, with a minimum of one record.
        value: SQL expression for the corrupted value. It may reference ``ticket``, the record's seeded hash.
    """

    defect_type: str
    column: str
    records: int | Fraction
    value: str = "NULL"

    def count(self, row_count: int) -> int:
        """Return the number of affected records in a table of ``row_count`` rows."""
        requested = (
            math.floor(self.records * row_count)
            if isinstance(self.records, Fraction)
            else self.records
        )
        return min(max(requested, int(self.records > 0)), row_count)


def generate_misspellings(categories: Sequence[str]) -> list[str]:
    """Generate case, whitespace and typo variants of each category, excluding any that are valid categories."""
    variants = (
        text
        for name in categories
        for text in (name.swapcase(), f"{name} ", name[:-1], name[:1] + name)
    )
    return sorted(set(variants) - set(categories))


def build_standard_defects(
    merchants: DataFrame, campaigns: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, list[Defect]]:
    """Build every defect the audit checks for, keyed by dataset, using the rates in ``settings.defects``."""
    # An id that sorts after the maximum existing id cannot collide with any of them.
    orphan_ids = combine_single_rows(
        summarise(merchants, merchant_id="concat_ws('-', max(merchant_id), 'unknown')"),
        summarise(campaigns, campaign_id="concat_ws('-', max(campaign_id), 'unknown')"),
    ).first()
    rates = settings.defects
    misspellings = generate_misspellings(settings.categories)
    bad_category = (
        f"array({literal_list(misspellings)})[int(pmod(ticket, {len(misspellings)}))]"
    )
    extreme_amount = (
        f"{EXTREME_AMOUNTS.start} + int(pmod(ticket, {len(EXTREME_AMOUNTS)}))"
    )
    amount_col = "transaction_amount"
    return {
        CUSTOMERS: [
            Defect(
                "missing_value",
                "income_band",
                Fraction(str(rates.missing_income_share)),
            )
        ],
        MERCHANTS: [
            Defect(
                "invalid_category", "category", rates.invalid_categories, bad_category
            )
        ],
        TRANSACTIONS: [
            Defect("missing_value", "city", Fraction(str(rates.missing_city_share))),
            Defect("duplicate_row", WHOLE_ROW, rates.duplicate_rows),
            Defect(
                "orphan_fk",
                "merchant_id",
                rates.orphan_merchants,
                literal(orphan_ids.merchant_id),
            ),
            Defect(
                "orphan_fk",
                "campaign_id",
                rates.orphan_campaigns,
                literal(orphan_ids.campaign_id),
            ),
            Defect(
                "negative_amount",
                amount_col,
                rates.negative_amounts,
                f"-greatest({amount_col}, 0.01)",
            ),
            Defect("extreme_value", amount_col, rates.extreme_amounts, extreme_amount),
            Defect(
                "bad_date",
                "transaction_date",
                rates.bad_dates,
                literal(f"{settings.end.year}-02-30"),
            ),
        ],
    }


def _take_lowest_draws(hashed: DataFrame, min_rows: int, row_count: int) -> DataFrame:
    """Return at least the ``min_rows`` rows with the lowest ``ticket`` hashes.

    The hashes are uniformly distributed, so a threshold filter avoids sorting nearly all other rows.
    """
    fraction = (min_rows + 6 * math.sqrt(min_rows) + 20) / max(row_count, 1)
    if fraction >= 1:
        return hashed
    candidates = hashed.filter(f"ticket <= {int(fraction * 2**64) - 2**63}")
    return candidates if candidates.count() >= min_rows else hashed


def _flag_defect_rows(
    table: DataFrame, key: str, defects: Sequence[Defect], seed: int
) -> DataFrame:
    """Add the ``ticket`` hash and a ``hit_i`` column that flags the rows selected for the i-th defect."""
    row_count, boundary_ranks, end_rank = table.count(), [], 0
    for defect in (defect for defect in defects if defect.records):
        end_rank = min(end_rank + defect.count(row_count), row_count)
        boundary_ranks += [end_rank - defect.count(row_count) + 1, end_rank]

    hashed = table.selectExpr("*", f"xxhash64({seed}L, 'defects', {key}) AS ticket")
    candidates = _take_lowest_draws(hashed, end_rank, row_count)
    boundary_rows = sorted(
        compute_order_statistics(
            candidates, ["ticket", key], lambda _: boundary_ranks
        ).collect()
    )
    bounds = [f"(bigint({row.ticket}), {literal(row[key])})" for row in boundary_rows]
    predicates = (
        f"(ticket, {key}) BETWEEN {low} AND {high}"
        for low, high in zip(bounds[::2], bounds[1::2], strict=True)
    )
    conditions = [
        next(predicates, "false") if defect.records else "false" for defect in defects
    ]
    return hashed.selectExpr(
        "*",
        *(f"{condition} AS hit_{index}" for index, condition in enumerate(conditions)),
    )


def apply_defects(
    dataset: str, table: DataFrame, defects: Sequence[Defect], seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return a corrupted copy of a clean table, with dates cast back to strings, and its defect log."""
    key = schemas.PRIMARY_KEYS[dataset]
    date_casts = {
        name: expr(f"string({name})") for name, dtype in table.dtypes if dtype == "date"
    }
    flagged = _flag_defect_rows(table.withColumns(date_casts), key, defects, seed)
    corrupted, entries = flagged, []
    for index, defect in enumerate(defects):
        if defect.column == WHOLE_ROW:
            corrupted = corrupted.withColumn(
                "copy_no", expr(f"explode(sequence(0, int(hit_{index})))")
            )
            detail = "'written twice'"
        else:
            corrupted = corrupted.withColumn(
                defect.column, expr(f"if(hit_{index}, {defect.value}, {defect.column})")
            )
            detail = f"format_string('was %s, now %s', string({defect.column}), string({defect.value}))"
        entries.append(
            f"hit_{index}, {literal(defect.defect_type)}, {literal(defect.column)}, {detail}"
        )
    defect_log = (
        flagged.filter(" OR ".join(f"hit_{index}" for index in range(len(defects))))
        .selectExpr(
            key,
            f"stack({len(entries)}, {', '.join(entries)}) AS (hit, defect_type, column_name, detail)",
        )
        .filter("hit")
        .selectExpr(
            f"'{dataset}' AS dataset",
            "defect_type",
            "column_name",
            f"{key} AS record_key",
            "detail",
        )
    )
    return corrupted.select(*table.columns), defect_log
