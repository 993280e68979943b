"""Partitioned Parquet tables in the session catalog: declare, append, replace periods.

Rollup tables are external Parquet tables partitioned by billing month (and
usage day) and tenant. Replacing periods moves their folders aside, writes the
new rows in one job and puts the folders back if anything fails, so a table
never stays half replaced.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cloudtally import schemas, session

# Table kinds: schema and partition columns.
TABLE_KINDS = {
    "daily_coverage": (schemas.DAILY_COVERAGE, schemas.DAILY_COVERAGE_PARTITIONS),
    "cost_history": (schemas.COST_HISTORY, schemas.COST_HISTORY_PARTITIONS),
    "monthly_summary": (schemas.MONTHLY_SUMMARY, schemas.MONTHLY_SUMMARY_PARTITIONS),
    "monthly_compute": (schemas.MONTHLY_COMPUTE, schemas.MONTHLY_COMPUTE_PARTITIONS),
    "daily_wide": (schemas.DAILY_WIDE, schemas.DAILY_WIDE_PARTITIONS),
    "dashboard_dataset": (schemas.DASHBOARD_DATASET, ["yearmonth", "modelid"]),
    "compute_extract": (schemas.COMPUTE_EXTRACT, ["yearmonth", "modelid"]),
}

# The partition column that comes after a period's own, in tables that keep a folder for each tenant.
TENANT = "modelid"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote(value) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partitions: list[str],
    location: str,
    if_not_exists: bool = True,
) -> str:
    """Declare an external Parquet table (Snappy) at ``location`` and register the partitions already there."""
    exists = "IF NOT EXISTS " if if_not_exists else ""
    spark.sql(
        f"CREATE TABLE {exists}{name} ({_ddl(schema)}) USING parquet "
        f"OPTIONS (compression 'snappy') PARTITIONED BY ({', '.join(partitions)}) LOCATION {_quote(location)}"
    )
    if session.path_exists(spark, location):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def create_rollup_tables(spark: SparkSession, locations: dict[str, str], prefix: str = "") -> dict[str, str]:
    """Declare the four rollup tables (daily coverage, cost history, monthly summary, monthly compute).

    ``locations`` maps each kind to its folder; returns kind -> table name.
    """
    names = {}
    for kind in ("daily_coverage", "cost_history", "monthly_summary", "monthly_compute"):
        schema, parts = TABLE_KINDS[kind]
        names[kind] = create_table(spark, f"{prefix}{kind}", schema, parts, locations[kind])
    return names


def table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def append(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Insert rows; partition values come from the rows. Columns are matched by name."""
    cols = table_columns(spark, table)
    parts = _partition_columns(spark, table)
    with _parallel_write(spark):
        rows.select(*cols).hint("rebalance", *parts).write.insertInto(table)


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def period_columns(spark: SparkSession, table: str) -> list[str]:
    """The partition columns that name a period: all but the tenant, by which a table need not be partitioned."""
    return [c for c in _partition_columns(spark, table) if c != TENANT]


# Smallest partition adaptive execution keeps when it merges shuffle output for a table write. Small enough
# that a write of a few thousand rows still spreads its partition files over every core; large writes are
# sized by the advisory partition size instead.
WRITE_MIN_PARTITION_SIZE = "1KB"


@contextlib.contextmanager
def _session_setting(spark: SparkSession, key: str, value: str):
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def _parallel_write(spark: SparkSession):
    return _session_setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", WRITE_MIN_PARTITION_SIZE)


@contextlib.contextmanager
def overwrite_mode(spark: SparkSession, mode: str):
    """Run inside ``static`` or ``dynamic`` partition overwrite mode, restoring the previous mode afterwards.

    The mode is a session setting, so table writes of one session should not
    run from several threads at once; separate jobs use separate sessions.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "static")
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace exactly the full partitions present in ``rows`` (dynamic overwrite); other partitions stay."""
    cols = table_columns(spark, table)
    parts = _partition_columns(spark, table)
    with overwrite_mode(spark, "dynamic"), _parallel_write(spark):
        rows.select(*cols).hint("rebalance", *parts).write.insertInto(table, overwrite=True)


def location(spark: SparkSession, table: str) -> str:
    """The folder that holds a table's partitions."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return details["data_type"].rstrip("/")


# Folders that hold replaced periods, while their replacement runs and after it has succeeded. Readers skip
# names that start with an underscore.
_ASIDE, _OBSOLETE, _PARTIAL = "_replaced-", "_obsolete-", "_partial-"
_LOCK = "_replacing"
# A run that has held a table for longer than this is taken for dead, so that tomorrow's run can clean up after it.
LOCK_HOURS = 12.0


class TableBusyError(RuntimeError):
    """Another run is replacing periods of the same table."""


@contextlib.contextmanager
def exclusive(spark: SparkSession, table: str):
    """Keep other runs from replacing periods of ``table`` meanwhile; raises TableBusyError if one is at it."""
    lock = f"{location(spark, table)}/{_LOCK}"
    if not session.create_new(spark, lock):
        age = session.age_hours(spark, lock)
        if age is None or age < LOCK_HOURS:
            raise TableBusyError(f"another run is replacing periods of {table}; if it is dead, remove {lock}")
        session.touch(spark, lock)
    try:
        yield
    finally:
        session.delete_path(spark, lock)


def _folder(period: dict) -> str:
    return "/".join(f"{c}={v}" for c, v in period.items())


def _forget_partitions(spark: SparkSession, table: str, found: list[dict]) -> None:
    """Remove partitions from the catalog; their files are not touched, since the tables are external."""
    specs = [f"PARTITION ({', '.join(f'{c} = {_quote(v)}' for c, v in spec.items())})" for spec in found]
    with contextlib.suppress(AnalysisException):  # the session does not keep this table's partitions in the catalog
        for i in range(0, len(specs), 1000):
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs[i : i + 1000])}")


def _register_partitions(spark: SparkSession, table: str) -> None:
    with contextlib.suppress(AnalysisException):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def restore_replaced(spark: SparkSession, table: str) -> bool:
    """Put back periods that an interrupted run left aside; what it had written for them is kept in a hidden folder."""
    root = location(spark, table)
    left = session.list_folders(spark, root, f"{_ASIDE}*")
    depth = len(period_columns(spark, table))
    for aside in left:
        for folder in session.list_folders(spark, aside, "/".join(["*"] * depth)):
            period = "/".join(folder.split("/")[-depth:])
            if session.path_exists(spark, f"{root}/{period}"):
                session.move_path(spark, f"{root}/{period}", f"{root}/{session.unique_name(_PARTIAL)}/{period}")
            session.move_path(spark, folder, f"{root}/{period}")
        session.move_path(spark, aside, f"{root}/{session.unique_name(_OBSOLETE)}")
    if left:
        _register_partitions(spark, table)
    return bool(left)


def replace_periods(spark: SparkSession, table: str, existing: DataFrame, rows: DataFrame | None) -> None:
    """Replace the periods of the ``existing`` partitions, for all tenants, by ``rows`` (none: clear them).

    A period is named by all partition columns but the tenant. Either the table
    ends with exactly ``rows`` in these periods and in those of ``rows``, or it
    stays as it was and the error is raised.
    """
    root, columns = location(spark, table), period_columns(spark, table)
    # Listed before anything moves, since a table that the catalog does not track is listed from its files.
    found = [r.asDict() for r in existing.collect()]
    new = [] if rows is None else [r.asDict() for r in rows.select(*columns).distinct().collect()]
    folders = sorted({_folder({c: spec[c] for c in columns}) for spec in [*found, *new]})
    run = session.unique_name("run")
    aside, partial = f"{root}/{_ASIDE}{run}", f"{root}/{_PARTIAL}{run}"
    moved: list[str] = []
    writing = False
    try:
        for folder in folders:
            if session.path_exists(spark, f"{root}/{folder}"):
                session.move_path(spark, f"{root}/{folder}", f"{aside}/{folder}")
                moved.append(folder)
        _forget_partitions(spark, table, found)
        writing = True
        if rows is not None:
            append(spark, rows, table)
        spark.catalog.refreshTable(table)
    except BaseException:
        # Until every folder has been moved, those still in place hold the table's own rows.
        written = [f for f in folders if writing and session.path_exists(spark, f"{root}/{f}")]
        for folder in written:
            session.move_path(spark, f"{root}/{folder}", f"{partial}/{folder}")
        for folder in moved:
            session.move_path(spark, f"{aside}/{folder}", f"{root}/{folder}")
        for emptied in [aside] * bool(moved) + [partial] * bool(written):
            session.delete_path(spark, emptied)
        _register_partitions(spark, table)
        raise
    if moved:
        # Renamed first, so that a run interrupted while deleting is not taken for one that failed.
        session.move_path(spark, aside, f"{root}/{_OBSOLETE}{run}")
        session.delete_path(spark, f"{root}/{_OBSOLETE}{run}")


def partitions(spark: SparkSession, table: str, values: list | None = None, column: str = "yearmonth") -> DataFrame:
    """The table's partitions as typed columns, read from the catalog without opening any data file.

    ``values`` limits the listing to those values of one partition column, so
    its size follows the window, not the table.
    """
    parts = _partition_columns(spark, table)
    types = {f.name: f.dataType for f in spark.table(table).schema.fields}
    spec = F.str_to_map(F.col("partition"), F.lit("/"), F.lit("="))
    cols = []
    for p in parts:
        raw = F.element_at(spec, F.lit(p))
        # Partition folders escape special characters as %XX; decode only those ('+' stays '+').
        decoded = F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))
        value = F.when(raw == "__HIVE_DEFAULT_PARTITION__", F.lit(None)).when(raw.contains("%"), decoded).otherwise(raw)
        cols.append(value.cast(types[p]).alias(p))
    try:
        if values is None:
            listings = [spark.sql(f"SHOW PARTITIONS {table}")]
        else:
            listings = [spark.sql(f"SHOW PARTITIONS {table} PARTITION ({column} = {_quote(v)})") for v in values]
    except AnalysisException:
        # The session does not keep this table's partitions in the catalog: list them from the files.
        scan = spark.table(table)
        if values is not None:
            scan = scan.where(F.col(column).isin(list(values)))
        return scan.select(*parts).distinct()
    if not listings:
        return spark.createDataFrame([], spark.table(table).select(*parts).schema)
    listing = listings[0]
    for more in listings[1:]:
        listing = listing.unionByName(more)
    return listing.select(*cols)
