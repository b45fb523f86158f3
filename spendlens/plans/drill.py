"""Validate the data quality checks by injecting known defects into copies of the cleaned tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from spendlens import schemas
from spendlens.concurrency import run_concurrently
from spendlens.functions.literals import literal_list
from spendlens.operators import defects, quality
from spendlens.operators.frames import union_by_name, summarise
from spendlens.plans.tables import CleanedTables
from spendlens.schemas import CAMPAIGNS, CUSTOMERS, MERCHANTS, TRANSACTIONS
from spendlens.sources.scratch import materialize
from spendlens.sources.store import WriteTransaction

CORRUPTED_TABLES = {
    dataset: f"damaged/{dataset}" for dataset in (CUSTOMERS, MERCHANTS, TRANSACTIONS)
}
DEFECT_LOG = "damaged/defect_log"
AUDIT = "drill/quality_report"
RECONCILIATION = "drill/quality_reconciliation"
OUTCOME = "drill/outcome"

_DEFECT_KEY = ("dataset", "defect_type", "column_name")
_COUNT_COLUMNS = ("planted", "found_before", "found_after", "caught", "kept")


def write_corrupted_tables(
    tables: CleanedTables,
    defect_specs: Mapping[str, Sequence[defects.Defect]],
    out: WriteTransaction,
) -> DataFrame:
    """Write corrupted copies of the cleaned customers, merchants and transactions, and a log of the injected defects."""
    originals = {dataset: tables.keep(dataset) for dataset in CORRUPTED_TABLES}

    def inject_defects(dataset: str) -> DataFrame:
        corrupted, dataset_log = defects.apply_defects(
            dataset, originals[dataset], defect_specs[dataset], tables.settings.seed
        )
        out.replace(CORRUPTED_TABLES[dataset], corrupted)
        return dataset_log

    defect_log = materialize(
        union_by_name(
            run_concurrently(
                out.spark,
                (partial(inject_defects, dataset) for dataset in CORRUPTED_TABLES),
            )
        )
    )
    out.replace(DEFECT_LOG, defect_log.drop("column_name"))
    return defect_log


def _to_raw_schema(dataset: str, df: DataFrame) -> DataFrame:
    """Cast ``df`` to the raw input schema. Rows with the same ID are identical here, so ``row_seq`` can be constant."""
    cast_exprs = (
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in schemas.COLUMNS[dataset].items()
    )
    return df.selectExpr(*cast_exprs, "0L AS row_seq")


def rehearse(tables: CleanedTables, out: WriteTransaction) -> None:
    """Inject defects, audit and clean the written copies independently of the defect log, then reconcile against it.

    For each defect type, ``OUTCOME`` holds the number injected (``planted``), the check's counts before and after
    injection, and how many injected records were detected (``caught``) and remained after cleaning (``kept``).
    """
    settings = tables.settings
    campaigns = {CAMPAIGNS: tables.raw[CAMPAIGNS]}
    defect_specs = defects.build_standard_defects(
        tables.merchants, tables.campaigns, settings
    )
    defect_log = write_corrupted_tables(tables, defect_specs, out)
    baseline = {
        dataset: _to_raw_schema(dataset, getattr(tables, dataset))
        for dataset in CORRUPTED_TABLES
    } | campaigns
    corrupted = {
        dataset: _to_raw_schema(dataset, out.read(name))
        for dataset, name in CORRUPTED_TABLES.items()
    } | campaigns

    def audit(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
        return materialize(quality.all_findings(raw_tables, settings))

    findings_before, findings_after = run_concurrently(
        out.spark, [partial(audit, baseline), partial(audit, corrupted)]
    )
    out.replace(
        RECONCILIATION,
        quality.reconcile(
            out.replace(AUDIT, quality.report(findings_after), "csv"), defect_log
        ),
        "csv",
    )

    cleaned = CleanedTables(corrupted, settings)
    retained_keys = union_by_name(
        df.selectExpr(
            f"'{dataset}' AS dataset", f"{schemas.PRIMARY_KEYS[dataset]} AS record_key"
        )
        for dataset, df in zip(
            CORRUPTED_TABLES,
            (cleaned.customers, cleaned.merchants, cleaned.purchases),
            strict=True,
        )
    )
    defect_keys = (
        f"({literal_list([name, spec.defect_type, spec.column])})"
        for name in defect_specs
        for spec in defect_specs[name]
    )
    detected = defect_log.join(
        quality.as_defects(findings_after), [*_DEFECT_KEY, "record_key"], "left_semi"
    )
    partial_counts = [
        out.spark.sql(
            f"SELECT *, true AS drilled FROM VALUES {', '.join(defect_keys)} AS kinds({', '.join(_DEFECT_KEY)})"
        ),
        defect_log.selectExpr(*_DEFECT_KEY, "1L AS planted"),
        quality.as_defects(findings_before).selectExpr(
            *_DEFECT_KEY, "row_count AS found_before"
        ),
        quality.as_defects(findings_after).selectExpr(
            *_DEFECT_KEY, "row_count AS found_after"
        ),
        detected.selectExpr(*_DEFECT_KEY, "1L AS caught"),
        defect_log.join(
            retained_keys, ["dataset", "record_key"], "left_semi"
        ).selectExpr(*_DEFECT_KEY, "1L AS kept"),
    ]
    aggregates = {name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS}
    totals = (
        summarise(
            union_by_name(partial_counts),
            *_DEFECT_KEY,
            **aggregates,
            drilled="any(drilled)",
        )
        .filter("drilled")
        .drop("drilled")
    )
    out.replace(OUTCOME, totals.orderBy(*_DEFECT_KEY), "csv")
