"""Merge newly loaded invoice lines, late arrivals included, into the fact.

The target is keyed by (invoice_no, line_no) and keeps, per key, the row with
the greatest ``loaded_at``. It is stored as month partitions by payment date
plus a commit log:

* each batch adds its lines to the payment months they belong to, in a new
  folder named for the batch and attempt, never over live files. Only months
  that hold an earlier version of one of its lines are rewritten with it;
* it then appends one commit row per month it wrote (batch id, month, folder,
  highest ``loaded_at`` merged so far, whether the folder replaces the month).
  A month's current data are the folders of its commits from the latest
  replacing one on.

A restarted or repeated job reads on from the highest merged ``loaded_at``,
that moment included, so later deliveries of a load day or month are merged
too. A batch that stopped before its commit left only an orphan folder that
nothing reads, and is redone. Keeping the greatest ``loaded_at`` is idempotent,
so a line that is read again cannot double. A correction that moves a line to
another payment month also rewrites the month it leaves. Only the commit log
(one row per month and batch) and the list of a batch's months are ever
collected to the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from weekledger.session import job_dir
from weekledger.sources.fact_load import FACT_COLUMNS, payment_month
from weekledger.sources.tables import REVENUE_LINES, read_table

KEY = ["invoice_no", "line_no"]
FEW_KEYS = 500_000  # sent to every task instead of shuffling the target's keys
COMMITS = "batch_id string, seq long, month string, path string, merged_to long, replaces boolean"


class MergeTarget:
    """A merged fact table at ``root`` (``data`` folders and ``commits`` log)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/commits"

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMITS).parquet(self.log_path)
        except AnalysisException:
            return None

    def applied_batches(self) -> set[str]:
        log = self.commits()
        if log is None:
            return set()
        return {r["batch_id"] for r in log.select("batch_id").distinct().collect()}

    def merged_to(self) -> tuple[int | None, int]:
        """The highest merged ``loaded_at`` (microseconds since 1970), null
        before the first commit, and the next sequence number."""
        log = self.commits()
        if log is None:
            return None, 0
        top = log.agg(F.max("merged_to"), F.max("seq")).first()
        return top[0], top[1] + 1

    def month_folders(self) -> dict[str, list[str]]:
        """Current folders per payment month."""
        log = self.commits()
        folders: dict[str, list[str]] = {}
        for r in log.orderBy("seq").collect() if log is not None else []:
            folders[r["month"]] = [r["path"]] if r["replaces"] in (None, True) else [*folders.get(r["month"], []), r["path"]]
        return folders

    def _lines(self, folders: Iterable[list[str]]) -> DataFrame:
        paths = [path for month in folders for path in month]
        if not paths:
            return self.spark.createDataFrame([], REVENUE_LINES)
        return self.spark.read.schema(REVENUE_LINES).parquet(*paths).select(*FACT_COLUMNS)

    def read(self) -> DataFrame:
        return self._lines(self.month_folders().values())

    def repeated_keys(self, lines: DataFrame) -> DataFrame:
        """Keys of ``lines`` that were loaded at several times or are in the
        target already: only these can meet an earlier version."""
        versions = lines.select(*KEY, "loaded_at", F.lit(False).alias("held"))
        if folders := self.month_folders():
            first, last = lines.agg(F.min("invoice_no"), F.max("invoice_no")).first()
            held = self._lines(folders.values()).filter(F.col("invoice_no").between(first, last))
            versions = versions.unionByName(held.select(*KEY, "loaded_at", F.lit(True).alias("held")))
        return (versions.groupBy(*KEY).agg(F.min("loaded_at").alias("a"), F.max("loaded_at").alias("b"), F.bool_and("held").alias("old"), F.bool_or("held").alias("held"))
                .filter("not old and (held or a < b)").select(*KEY))

    def merge(self, batch: DataFrame, batch_id: str, seq: int, folders: dict[str, list[str]] | None = None,
              repeated: DataFrame | None = None) -> dict[str, list[str]]:
        """Upsert ``batch`` (one batch id) and commit it.

        ``folders`` (current month folders) and ``repeated`` (the keys that may
        be in the target) may be passed by a caller that tracks them; otherwise
        they are read. Returns the current folders of the months it wrote.
        """
        batch = batch.select(*FACT_COLUMNS)
        merged_to = batch.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
        if merged_to is None:
            return {}
        if folders is None:
            folders = self.month_folders()
        known = batch if repeated is None else batch.join(repeated, KEY, "left_semi")
        replaced = self._months_holding(known, folders)
        newest = Window.partitionBy(*KEY).orderBy(F.col("loaded_at").desc(), *[F.col(c) for c in FACT_COLUMNS])
        # The ranking drops copies and older versions inside each task before
        # its shuffle, the only one that whole lines pass.
        merged = (self._lines(folders[m] for m in replaced).unionByName(batch)
                  .withColumn("_rn", F.row_number().over(newest)).filter("_rn = 1").drop("_rn")
                  .withColumn("payment_month", payment_month(F.col("payment_date"))))
        folder = f"{self.root}/data/batch={batch_id}/attempt={uuid.uuid4().hex}"
        merged.write.partitionBy("payment_month").parquet(folder)
        written = {r["payment_month"] for r in self.spark.read.parquet(folder).select(F.col("payment_month").cast("string")).distinct().collect()}
        for m in set(replaced) - written:
            # A month whose only lines moved away keeps an empty folder.
            merged.drop("payment_month").limit(0).write.parquet(f"{folder}/payment_month={m}")
        paths = {m: f"{folder}/payment_month={m}" for m in sorted({*written, *replaced})}
        log_rows = [(batch_id, seq, m, path, merged_to, m in replaced) for m, path in paths.items()]
        self.spark.createDataFrame(log_rows, COMMITS).coalesce(1).write.mode("append").parquet(self.log_path)
        return {m: [path] if m in replaced else [*folders.get(m, []), path] for m, path in paths.items()}

    def _months_holding(self, lines: DataFrame, folders: dict[str, list[str]]) -> list[str]:
        """Months of the target that hold a version of one of ``lines``. Reads
        only keys, and shuffles them only if ``lines`` are many."""
        if not folders:
            return []
        keys = lines.select(*KEY).distinct().cache()
        count, first, last = keys.agg(F.count("*"), F.min("invoice_no"), F.max("invoice_no")).first()
        found = []
        if count:
            held = self._lines(folders.values()).filter(F.col("invoice_no").between(first, last))
            found = [r[0] for r in held.join(F.broadcast(keys) if count <= FEW_KEYS else keys, KEY, "left_semi")
                     .select(payment_month(F.col("payment_date"))).distinct().collect()]
        keys.unpersist()
        return found


def merge_in_batches(spark: SparkSession, lines: DataFrame, target_root: str,
                     batch_unit: str = "month", stop_after: int | None = None) -> MergeTarget:
    """Replay ``lines`` into the target in ``loaded_at`` order, one batch per
    load ``batch_unit`` ('day' or 'month'); resumes after a stop.

    The batch list comes from one small aggregate, the keys with several
    versions from one pass over all keys; the month-to-folder map is read from
    the log once and then kept up to date as batches commit. ``stop_after``
    ends the run after that many newly applied batches (to rehearse a stop and
    restart).
    """
    target = MergeTarget(spark, target_root)
    unit = {"day": "DAY", "month": "MONTH"}[batch_unit]
    merged_to, next_seq = target.merged_to()
    if merged_to is not None:
        lines = lines.filter(F.col("loaded_at") >= F.timestamp_micros(F.lit(merged_to)))
    # Batch limits stay numbers on the driver, whatever its time zone.
    start = F.date_trunc(unit, F.col("loaded_at"))
    end = start + F.expr(f"INTERVAL 1 {unit}")
    name = F.date_format(start, "yyyy-MM-dd" if batch_unit == "day" else "yyyy-MM")
    plan = lines.select(F.unix_micros(start), F.unix_micros(end), name).distinct().collect()
    folders, repeated = target.month_folders(), target.repeated_keys(lines).cache()
    for applied, (begin, stop, batch_id) in enumerate(sorted(plan)):
        if stop_after is not None and applied >= stop_after:
            break
        # A plain range on loaded_at reaches the scan (row-group statistics skip
        # other loads when files follow load order).
        batch = lines.filter((F.col("loaded_at") >= F.timestamp_micros(F.lit(begin)))
                             & (F.col("loaded_at") < F.timestamp_micros(F.lit(stop))))
        folders.update(target.merge(batch, batch_id, next_seq + applied, folders, repeated))
    repeated.unpersist()
    return target


def late_line_merge(spark: SparkSession, source: str) -> DataFrame:
    """Replay the source's invoice lines month by month of loading into a
    fresh merged target under the shared folder, and return the target."""
    lines = read_table(spark, source, "revenue_lines")
    target = merge_in_batches(spark, lines, job_dir(spark, "late_line_merge"))
    return target.read()


# ---- Reference SQL ---------------------------------------------------------
# Final target after every batch: per key, the row with the greatest loaded_at.
LATE_LINE_MERGE_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM revenue_lines)
QUALIFY row_number() OVER (PARTITION BY invoice_no, line_no ORDER BY loaded_at DESC) = 1
"""
