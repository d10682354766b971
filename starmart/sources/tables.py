"""Table schemas, input readers and the Parquet table store of a warehouse.

Inputs are read as ``<folder>/<name>.parquet`` (a file or a folder of files).
A :class:`TableStore` keeps one folder per table under a root that should sit
on shared storage (HDFS, object store). Append-only tables (staging, the
dimension, the facts) are partitioned by a batch label, and every append
replaces the partition of its own label (dynamic partition overwrite): a
fresh label appends, and a replayed label, such as a streaming micro-batch
run again after a failure, rewrites its rows instead of adding them twice.
Replaced tables (the marts) are split by month and written as numbered folders,
``version=N`` for the whole table or ``changes=N`` for some of its months.
Readers take each month from the newest folder that has it. A folder counts once
its ``_SUCCESS`` marker exists, so all months of a change appear in one step, a
reader never sees half of it, and an upsert never overwrites files it is reading.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, _S, True) for n in names])


# Staging tables hold text exactly as the sources sent it.
CUSTOMERS_RAW = _text("id", "name", "dob", "created_at")
CUSTOMER_ADDRESSES = _text("id", "customer_id", "address", "city", "province", "created_at")
SALES_RAW = _text("vin", "customer_id", "model", "invoice_date", "price", "created_at")
AFTER_SALES_RAW = _text(
    "service_ticket", "vin", "customer_id", "model", "service_date", "service_type", "created_at"
)

DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_sk", _L, True),
        T.StructField("src_customer_id", _L, True),
        T.StructField("name", _S, True),
        T.StructField("dob", _D, True),
        T.StructField("address", _S, True),
        T.StructField("city", _S, True),
        T.StructField("province", _S, True),
        T.StructField("registration_date", _TS, True),
        T.StructField("address_updated_at", _TS, True),
        T.StructField("dw_inserted_at", _TS, True),
    ]
)

FACT_SALES = T.StructType(
    [
        T.StructField("sales_sk", _L, True),
        T.StructField("vin", _S, True),
        T.StructField("customer_sk", _L, True),
        T.StructField("model", _S, True),
        T.StructField("invoice_date", _D, True),
        T.StructField("price", _L, True),
        T.StructField("transaction_date", _TS, True),
        T.StructField("dw_inserted_at", _TS, True),
    ]
)

FACT_AFTER_SALES = T.StructType(
    [
        T.StructField("after_sales_sk", _L, True),
        T.StructField("service_ticket", _S, True),
        T.StructField("vin", _S, True),
        T.StructField("customer_sk", _L, True),
        T.StructField("model", _S, True),
        T.StructField("service_date", _D, True),
        T.StructField("service_type", _S, True),
        T.StructField("transaction_date", _TS, True),
        T.StructField("dw_inserted_at", _TS, True),
    ]
)

MART_SALES = T.StructType(
    [
        T.StructField("periode", _D, True),
        T.StructField("class", _S, True),
        T.StructField("model", _S, True),
        T.StructField("total", _L, True),
    ]
)

MART_PRIORITY = T.StructType(
    [
        T.StructField("periode", _D, True),
        T.StructField("vin", _S, True),
        T.StructField("src_customer_id", _L, True),
        T.StructField("customer_name", _S, True),
        T.StructField("address", _S, True),
        T.StructField("count_service", _L, True),
        T.StructField("priority", _S, True),
    ]
)

STAGING_SCHEMAS = {
    "customers_raw": CUSTOMERS_RAW,
    "customer_addresses": CUSTOMER_ADDRESSES,
    "sales_raw": SALES_RAW,
    "after_sales_raw": AFTER_SALES_RAW,
}

WAREHOUSE_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER,
    "fact_sales": FACT_SALES,
    "fact_after_sales": FACT_AFTER_SALES,
}

MART_SCHEMAS = {
    "mart_sales_monthly": MART_SALES,
    "mart_customer_priority": MART_PRIORITY,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_input(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read input table ``name`` stored as ``<folder>/<name>.parquet``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if schema is None:
        schema = {**STAGING_SCHEMAS, **WAREHOUSE_SCHEMAS, **MART_SCHEMAS}.get(name)
    return conform(df, schema) if schema is not None else df


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh temporary folder of its own; a cluster session
    without it is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="starmart-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the shared folder, unique to one run."""
    return f"{shared_dir(spark)}/starmart/{label}-{uuid.uuid4().hex[:12]}"


def stored_copy(df: DataFrame) -> DataFrame:
    """``df`` computed once, written under the shared folder and read back.

    Unlike a checkpoint the copy is compressed, and each later step reads only
    the columns that it uses.
    """
    path = new_run_dir(df.sparkSession, "copy")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Partition column that labels each appended batch of an append-only table.
BATCH_COLUMN = "load_batch"

# Extra partition columns per table, derived from a date column: facts and marts
# are split by month, so work that touches a few months reads only those.
MONTH_PARTITIONS = {
    "fact_sales": ("invoice_month", "invoice_date"),
    "fact_after_sales": ("service_month", "service_date"),
    "fact_sales_corrected": ("invoice_month", "invoice_date"),
    "fact_sales_superseded": ("invoice_month", "invoice_date"),
    "mart_sales_monthly": ("periode_month", "periode"),
    "mart_customer_priority": ("periode_month", "periode"),
}
# The folder value that Spark gives to a NULL partition.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Changes of single months after which the next one writes the whole table again,
# so that readers never list more folders than this.
MAX_CHANGES = 60
# Which batches of its source tables each version of a mart was computed from.
MART_SOURCES = T.StructType([T.StructField("table_name", _S, True), T.StructField("batch", _S, True)])


class TableStore:
    """Parquet tables kept as folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # file system helpers -------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str, finished: bool = True) -> list[tuple[int, str]]:
        """Number and name of the version folders; with ``finished``, of complete ones only."""
        fs, p = self._fs_path(self.path(name))
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            leaf = status.getPath().getName()
            marker = self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if leaf.startswith(("version=", "changes=")) and (not finished or fs.exists(marker)):
                found.append((int(leaf.split("=", 1)[1]), leaf))
        return sorted(found)

    def _since_whole(self, name: str) -> list[str]:
        """The newest folder with the whole table, and the changes after it."""
        leaves = [leaf for _, leaf in self._versions(name)]
        whole = [i for i, leaf in enumerate(leaves) if leaf.startswith("version=")]
        return leaves[whole[-1]:] if whole else leaves

    def month_folders(self, name: str) -> dict[str, str]:
        """The folder with the current rows of each month of a replaced table."""
        prefix = f"{MONTH_PARTITIONS[name][0]}="
        found = {}
        for leaf in self._since_whole(name):
            fs, p = self._fs_path(f"{self.path(name)}/{leaf}")
            for status in fs.listStatus(p):
                month = status.getPath().getName()
                if month.startswith(prefix):
                    found[month[len(prefix):]] = f"{self.path(name)}/{leaf}/{month}"
        return found

    # tables -------------------------------------------------------------
    def _batches(self, name: str) -> list[str]:
        fs, p = self._fs_path(self.path(name))
        if not fs.exists(p):
            return []
        prefix = f"{BATCH_COLUMN}="
        return [s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith(prefix)]

    def has_batch(self, name: str, batch: str) -> bool:
        """Whether rows were appended under the label ``batch``."""
        return f"{BATCH_COLUMN}={batch}" in self._batches(name)

    def exists(self, name: str) -> bool:
        return bool(self._versions(name)) or bool(self._batches(name))

    def batches(self, name: str) -> list[str]:
        """The labels under which rows were appended."""
        return [b.split("=", 1)[1] for b in self._batches(name)]

    def read(
        self,
        name: str,
        schema: T.StructType,
        with_month: bool = False,
        without_batch: str | None = None,
        batches: Sequence[str] | None = None,
        months: Sequence[dt.date] | None = None,
    ) -> DataFrame:
        """The table's current rows, or an empty frame when it has none.

        ``batches`` takes only the rows appended under these labels, ``months``
        only those months of a table that is split by month; the files of others
        are not read.

        ``without_batch`` leaves out the rows appended under that label, so a
        replayed batch sees the table as it was before it.

        ``with_month`` keeps the month partition column of a fact table, so
        filters and semi-joins on it prune whole partitions.
        """
        month = MONTH_PARTITIONS.get(name)
        if self._versions(name):
            wanted = None if months is None else {str(m) for m in months}
            folders = [f for m, f in self.month_folders(name).items() if wanted is None or m in wanted]
            if folders:
                return conform(self.spark.read.schema(schema).parquet(*folders), schema)
        elif self._batches(name):
            df = self.spark.read.parquet(self.path(name))
            if without_batch is not None:
                df = df.where(F.col(BATCH_COLUMN).cast("string") != without_batch)
            if batches is not None:
                df = df.where(F.col(BATCH_COLUMN).cast("string").isin(list(batches)))
            if months is not None:
                df = df.where(F.col(month[0]).isin(list(months)))
            cols = [df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
            return df.select(*cols, df[month[0]]) if month and with_month else df.select(*cols)
        empty = self.spark.createDataFrame([], schema)
        return empty.withColumn(month[0], F.lit(None).cast("date")) if month and with_month else empty

    def partition_columns(self, name: str) -> list[tuple[str, str]]:
        """Partition columns of a table, with their types."""
        cols = [] if name in MART_SCHEMAS else [(BATCH_COLUMN, "string")]
        if name in MONTH_PARTITIONS:
            cols.append((MONTH_PARTITIONS[name][0], "date"))
        return cols

    def append(self, name: str, df: DataFrame, batch: str | None = None) -> None:
        """Append rows as batch ``batch`` (a fresh label when omitted).

        Writing the same label again replaces that batch's rows, which makes
        a retried or replayed write idempotent.
        """
        label = batch or uuid.uuid4().hex
        out, parts = self._by_month(name, df.withColumn(BATCH_COLUMN, F.lit(label)))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN, *parts)
            .parquet(self.path(name))
        )

    def _by_month(self, name: str, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """``df`` ready to be written by month, and the partition columns that this takes."""
        if name not in MONTH_PARTITIONS:
            return df, []
        month, source = MONTH_PARTITIONS[name]
        # Rebalance on the month first: adaptive execution then sizes the
        # write tasks, so each month gets a few full files rather than a
        # small file from every task.
        return df.withColumn(month, F.trunc(source, "month")).hint("rebalance", month), [month]

    def replace(self, name: str, df: DataFrame, months: Sequence[dt.date] | None = None) -> int:
        """Write ``df`` as the table's next version and return its number.

        With ``months``, ``df`` holds the new rows of these months; only they are
        written, and the files of other months stay. A month without a row in
        ``df`` stays as it was.
        The previous version stays readable until the new one is complete,
        so ``df`` may be computed from the table itself. A folder left by a
        stopped write keeps its number; the new version is counted above it.
        """
        numbers = [n for n, _ in self._versions(name, finished=False)]
        nxt = (numbers[-1] + 1) if numbers else 1
        if months is not None and len(self._since_whole(name)) > MAX_CHANGES:
            changed = {str(m) for m in months}
            others = [f for m, f in self.month_folders(name).items() if m not in changed]
            if others:
                df = df.unionByName(self.spark.read.schema(df.schema).parquet(*others))
            months = None
        out, parts = self._by_month(name, df)
        leaf = "version" if months is None else "changes"
        out.write.mode("errorifexists").partitionBy(*parts).parquet(f"{self.path(name)}/{leaf}={nxt}")
        return nxt

    def note_sources(self, name: str, sources: dict[str, list[str]]) -> None:
        """Record from which batches of its source tables the mart's current version was computed."""
        version = self._versions(name)[-1][0]
        rows = [(table, batch) for table, batches in sources.items() for batch in batches]
        self.append("mart_sources", self.spark.createDataFrame(rows, MART_SOURCES).coalesce(1), batch=f"{name}-{version}")

    def noted_sources(self, name: str) -> dict[str, set[str]] | None:
        """The batches behind the mart's current version, or None where nothing is recorded."""
        versions = self._versions(name)
        label = f"{name}-{versions[-1][0]}" if versions else ""
        if not self.has_batch("mart_sources", label):
            return None
        # One row per load.
        found: dict[str, set[str]] = {}
        for table, batch in self.read("mart_sources", MART_SOURCES, batches=[label]).collect():
            found.setdefault(table, set()).add(batch)
        return found

    def seed(self, name: str, df: DataFrame, versioned: bool = False) -> None:
        """Create a table from ``df`` if it does not exist yet."""
        if self.exists(name):
            return
        if versioned:
            self.replace(name, df)
        else:
            self.append(name, df, batch="seed")
