"""CSV exports and checksum-verified backups of tables."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64
from pyspark.sql.types import StructType

from matinee.sources.filesystem import HadoopPath
from matinee.tables import Table

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Multiline CSV files are not splittable, so each must be small enough for a single task.
_CSV_MAX_RECORDS_PER_FILE = 2_000_000

_BACKUP_MANIFEST = "backup.json"


class BackupError(RuntimeError):
    """Raised when a backup is incomplete or fails verification."""


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV with headers to a new directory. Nulls are blank and empty strings are quoted."""
    df.write.options(
        **_CSV_OPTIONS,
        timestampFormat=_CSV_TIME_FORMAT,
        maxRecordsPerFile=_CSV_MAX_RECORDS_PER_FILE,
    ).csv(path)


def read_csv_export(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV export losslessly, failing on any malformed record."""
    # With the default nullValue, Spark would also read quoted empty strings as null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(table.ddl).options(
        **_CSV_OPTIONS, nullValue=null_sentinel
    )
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def write_backup(df: DataFrame, path: str) -> None:
    """Write a self-contained backup to a new directory.

    The manifest (schema and source fingerprint) is written last and marks the backup as complete.
    """
    backup_dir = HadoopPath(df.sparkSession, path)
    df.write.parquet(str(backup_dir / "rows"), compression="zstd")
    manifest = {"schema": df.schema.jsonValue(), "fingerprint": fingerprint(df)}
    (backup_dir / _BACKUP_MANIFEST).create_text(json.dumps(manifest))


class Backup:
    """A completed table backup."""

    def __init__(self, spark: SparkSession, path: str):
        backup_dir = HadoopPath(spark, path)
        if not (backup_dir / _BACKUP_MANIFEST).exists():
            raise BackupError(f"{path} holds no finished backup")
        manifest = json.loads((backup_dir / _BACKUP_MANIFEST).read_text())
        schema = StructType.fromJson(manifest["schema"])
        self.rows = spark.read.schema(schema).parquet(str(backup_dir / "rows"))
        self._fingerprint = manifest["fingerprint"]

    def verify(self, restored: DataFrame) -> None:
        """Raise ``BackupError`` unless ``restored`` matches the source table's fingerprint."""
        actual = fingerprint(restored.select(self.rows.columns))
        if actual != self._fingerprint:
            raise BackupError(f"Backed up {self._fingerprint} but restored {actual}")


def fingerprint(df: DataFrame) -> dict[str, int]:
    """Return the row count and order-independent sum of 64-bit row hashes, shuffling no rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    row_count, checksum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    ).first()
    return {"rows": row_count, "checksum": int(checksum or 0)}
