"""Batch ingest of the newest address drop into staging.

Per drop folder the newest candidate file (greatest name) is parsed and
validated; a file with any bad time or a missing column is rejected whole.
Only records beyond the copies already staged are appended (a multiset
difference, NULL equal to NULL), so running the ingest again adds nothing
and a folder without a file is not an error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmart.sources.drops import ADDRESS_COLUMNS, latest_candidates, records_with_verdicts
from starmart.sources.tables import CUSTOMER_ADDRESSES, TableStore, conform


@dataclass
class IngestPlan:
    """Records to append and the per-file verdicts of the chosen files."""

    new_records: DataFrame
    verdicts: DataFrame


def plan_latest_ingest(files: DataFrame, staged: DataFrame) -> IngestPlan:
    """Plan the ingest of each folder's newest candidate file."""
    chosen = files.join(latest_candidates(files).select("path"), "path", "left_semi")
    records, verdicts = records_with_verdicts(chosen)
    accepted = verdicts.where("accepted").select("path")
    incoming = records.join(accepted, "path", "left_semi").select(*ADDRESS_COLUMNS)
    new_records = incoming.exceptAll(staged.select(*ADDRESS_COLUMNS))
    return IngestPlan(new_records, verdicts)


@dataclass
class IngestReport:
    rows_added: int
    rejected_files: list[str]


def ingest_latest_drop(files: DataFrame, store: TableStore, table: str = "customer_addresses") -> IngestReport:
    """Append the newest accepted drop of each folder to the staging table
    ``table`` of ``store`` and report rows added and files rejected."""
    staged = store.read(table, CUSTOMER_ADDRESSES)
    plan = plan_latest_ingest(files, staged)
    # Materialise before appending: the difference reads the table it grows.
    new_records = conform(plan.new_records, CUSTOMER_ADDRESSES).checkpoint(eager=True)
    rejected = [r["path"] for r in plan.verdicts.where("NOT accepted").select("path").collect()]
    added = new_records.count()
    if added:
        store.append(table, new_records)
    return IngestReport(added, sorted(rejected))
