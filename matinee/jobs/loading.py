"""Jobs that overwrite a table from an external source or a backup."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matinee.execution import cached
from matinee.jobs.serial_ids import forget_last_id
from matinee.operators.audits import check_constraints
from matinee.sources.archives import Backup, BackupError
from matinee.sources.warehouse import Warehouse
from matinee.tables import Table


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded and quarantined rows for a table load."""

    loaded: int
    rejected: int


def rejects_of(table: Table) -> Table:
    """Return the quarantine table for the last load's rejected rows and their ``violations``."""
    return replace(table.extended(violations="string"), name=f"{table.name}_rejects")


def load_table(warehouse: Warehouse, table: Table, df: DataFrame) -> LoadReport:
    """Overwrite ``table`` with ``df``, quarantining rows that violate the table's constraints."""
    is_valid = col("violations").isNull()
    with warehouse.transaction() as txn:
        with cached(check_constraints(table.conform(df), table)) as validated_df:
            loaded_df = txn.replace(table, validated_df.filter(is_valid))
            rejected_df = txn.replace(rejects_of(table), validated_df.filter(~is_valid))
        forget_last_id(txn, table)
    return LoadReport(loaded_df.count(), rejected_df.count())


def restore_table(warehouse: Warehouse, table: Table, backup_dir: str) -> DataFrame:
    """Overwrite ``table`` from a backup, committing only if the restored rows pass verification."""
    backup = Backup(warehouse.spark, backup_dir)
    if unknown_cols := [
        name for name in backup.rows.columns if name not in table.types
    ]:
        raise BackupError(
            f"{table.name} has no place for the columns {', '.join(unknown_cols)}"
        )
    with warehouse.transaction() as txn:
        restored_df = txn.replace(table, backup.rows)
        backup.verify(restored_df)
        forget_last_id(txn, table)
    return restored_df
