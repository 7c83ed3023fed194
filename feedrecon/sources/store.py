"""A folder of committed batches: event log, state changes, quarantine and cursor.

Layout under ``root``::

    log/batch=N/attempt=A/           event log rows the batch added
    quarantine/batch=N/attempt=A/    rejected events with their reason
    state/batch=N/step=S/attempt=A/  state rows the batch changed, step by step
    claimed/batch=N/attempt=A/       state rows claimed for enrichment, unless a step has them all
    results/batch=N/attempt=A/       fetch results, written before they are used
    snapshot_state/batch=N/attempt=A/  the whole state, so that earlier changes need no reading
    commits/batch=N/attempt=A/       one row: batch, attempt, cursor, steps, tables written

A batch writes all its data to fresh attempt folders and then its commit row;
readers see only committed attempts. A batch that fails before its commit
changes nothing, and running it again writes a new attempt. Nothing is ever
deleted or overwritten, so a lost executor or a restarted stream cannot
leave a half-written version behind. The current state is the base table
with, per entity, its newest committed change (highest batch, then step).
A change that leaves the stored record as it was is written without it, with
``record_kept`` set; readers take the record from the entity's row before.

Only the commit rows (one per batch) are read on the driver, to pick the
attempt folders and the cursor.

A stream's micro-batch ``i`` is stored as batch :func:`stream_batch` ``(i)``,
spaced ``STREAM_STRIDE`` apart, so steps run outside the stream (draining
pending rows, compaction) take the ids between two micro-batches with
:meth:`SyncStore.next_batch` and are seen, in order, by every later
micro-batch, replays included. A store takes one stream; batches written
before the stream starts use ids below ``STREAM_STRIDE``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from feedrecon import schemas
from feedrecon.operators.log import LOG_COLUMNS

COMMIT = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("cursor", T.LongType()),
        T.StructField("steps", T.IntegerType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("snapshot", T.BooleanType()),
        T.StructField("kinds", T.ArrayType(T.StringType())),
        T.StructField("low_seq", T.LongType()),
        T.StructField("high_seq", T.LongType()),
    ]
)

LOG = T.StructType([f for f in schemas.LANDED_EVENT.fields if f.name in LOG_COLUMNS])

CHANGE = T.StructType([*schemas.STATE.fields, T.StructField("record_kept", T.BooleanType())])

SNAPSHOT = T.StructType([*schemas.STATE.fields, T.StructField("pending", T.BooleanType())])

BASE, OPEN = -1, (1 << 63) - 1  # where base rows and an open batch's steps stand in the order of batches
SETTLED = "settled_after_"  # with the number of batches before

RECORD_ID, OWNERS = ("hendelsesidentifikator",), ("eieropplysninger",)  # fields of the record that reports and the reconciliation need

STREAM_STRIDE = 1 << 20
COMPACT_EVERY = 30  # batches between two snapshots of the state in a stream


def stream_batch(batch_id: int) -> int:
    """The store batch of a stream's micro-batch ``batch_id``."""
    return (batch_id + 1) * STREAM_STRIDE


@dataclass(frozen=True)
class Commit:
    batch: int
    attempt: str
    cursor: int | None
    steps: int
    snapshot: bool = False
    kinds: tuple[str, ...] = ()
    low_seq: int | None = None  # of the log rows it added; unknown if None
    high_seq: int | None = None

    def wrote(self, kind: str) -> bool:
        return kind in self.kinds

    def logged_within(self, low: int | None, high: int | None) -> bool:
        """Whether it may have logged a seq from ``low`` to ``high``; with no limits given, any."""
        if not self.wrote("log"):
            return False
        return low is None or self.low_seq is None or (self.low_seq <= high and low <= self.high_seq)


class BatchTaken(RuntimeError):
    """Two writers have worked on the same batch; the later one has to begin again."""


class SyncStore:
    """Committed batches of one sync, over a base state table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_state: DataFrame | None = None,
        base_log: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_state = base_state
        self.base_log = base_log
        self._commits: list[Commit] | None = None
        self._written: dict[tuple[int, str], set[str]] = {}

    def _mark(self, kind: str, batch: int, attempt: str) -> None:
        self._written.setdefault((batch, attempt), set()).add(kind)

    # Paths

    def _path(self, kind: str, batch: int, attempt: str, step: int | None = None) -> str:
        step_part = f"/step={step}" if step is not None else ""
        return f"{self.root}/{kind}/batch={batch}{step_part}/attempt={attempt}"

    @staticmethod
    def new_attempt() -> str:
        return uuid.uuid4().hex

    # Reading

    def refresh(self) -> None:
        """Forget the cached commit rows, to see batches committed by another writer."""
        self._commits = None

    def _load_commits(self) -> list[Commit]:
        try:
            rows = self.spark.read.schema(COMMIT).parquet(f"{self.root}/commits/*/*").collect()
        except AnalysisException:
            return []
        latest: dict[int, T.Row] = {}
        for row in rows:
            held = latest.get(row.batch)
            if held is None or row.committed_at > held.committed_at:
                latest[row.batch] = row
        return [
            Commit(r.batch, r.attempt, r.cursor, r.steps, bool(r.snapshot), tuple(r.kinds or ()), r.low_seq, r.high_seq)
            for _, r in sorted(latest.items())
        ]

    def commits(self, before: int | None = None) -> list[Commit]:
        """One commit per batch (the latest attempt), in batch order.

        The commit rows are read once and then kept; this store's own commits
        are added as they are written.
        """
        if self._commits is None:
            self._commits = self._load_commits()
        return [c for c in self._commits if before is None or c.batch < before]

    def cursor(self, before: int | None = None) -> int | None:
        """The highest ``seq`` seen by committed batches, or None when unset."""
        values = [c.cursor for c in self.commits(before) if c.cursor is not None]
        return max(values) if values else None

    def _read(self, schema: T.StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _since_snapshot(self, before: int | None) -> tuple[Commit | None, list[Commit]]:
        """The newest snapshot commit before ``before`` and the commits after it."""
        commits = self.commits(before)
        snaps = [i for i, c in enumerate(commits) if c.snapshot]
        if not snaps:
            return None, commits
        return commits[snaps[-1]], commits[snaps[-1] + 1 :]

    def log(self, before: int | None = None, low: int | None = None, high: int | None = None) -> DataFrame:
        """The event log: the base log plus all committed batches, one row per ``seq``.

        With ``low`` and ``high``, only that range of seqs: batches that logged none of it are not opened.
        """
        added = self._read(LOG, [self._path("log", c.batch, c.attempt) for c in self.commits(before) if c.logged_within(low, high)])
        whole = added if self.base_log is None else self.base_log.select(*LOG.fieldNames()).unionByName(added)
        return whole if low is None else whole.where(F.col("seq").between(low, high))

    def write_extra(self, kind: str, batch: int, attempt: str, rows: DataFrame) -> DataFrame:
        """Write a further per-batch table, published by the batch's commit like the others, and return it read back."""
        path = self._path(kind, batch, attempt)
        rows.write.mode("errorifexists").parquet(path)
        self._mark(kind, batch, attempt)
        return self.spark.read.schema(rows.schema).parquet(path)

    def read_extra(self, kind: str, schema: T.StructType, before: int | None = None, since: int | None = None) -> DataFrame:
        """The rows of a further per-batch table over committed batches, from batch ``since`` on if given."""
        paths = [self._path(kind, c.batch, c.attempt) for c in self.commits(before) if c.wrote(kind) and (since is None or c.batch >= since)]
        return self._read(schema, paths)

    def quarantine(self, before: int | None = None) -> DataFrame:
        schema = T.StructType(schemas.LANDED_EVENT.fields + [T.StructField("reject_reason", T.StringType())])
        paths = [self._path("quarantine", c.batch, c.attempt) for c in self.commits(before) if c.wrote("quarantine")]
        return self._read(schema, paths)

    def changes(self, before: int | None = None) -> DataFrame | None:
        """Committed state changes after the latest snapshot, with their ``batch`` and ``step`` order."""
        return self._read_changes(self._since_snapshot(before)[1])

    def _read_changes(self, later: list[Commit]) -> DataFrame | None:
        paths = [self._path("state", c.batch, c.attempt, step) for c in later for step in range(c.steps)]
        if not paths:
            return None
        # One scan however many batches there are; the order comes from the folder names.
        order = T.StructType().add("batch", T.LongType()).add("step", T.IntegerType()).add("attempt", T.StringType())
        reader = self.spark.read.schema(T.StructType(CHANGE.fields + order.fields))
        return reader.option("basePath", f"{self.root}/state").parquet(*paths).drop("attempt")

    def mark_settled(self, batch: int, attempt: str) -> None:
        """Note that a batch looked up every row that was pending, so that none is left of the batches before."""
        self._mark(f"{SETTLED}{len(self.commits(batch))}", batch, attempt)

    @staticmethod
    def _settled(commits: list[Commit]) -> list[int]:
        return [i for i, c in enumerate(commits) if c.wrote(f"{SETTLED}{i}")]

    def all_settled(self, before: int | None = None) -> bool:
        """Whether the last batch looked up every pending row, so that only an open batch's steps can have any."""
        commits = self.commits(before)
        return bool(commits) and self._settled(commits)[-1:] == [len(commits) - 1]

    def pending(self, before: int | None = None, steps: Sequence[DataFrame] = ()) -> DataFrame:
        """The pending rows of the current state, without their records, which are about to be replaced.

        They are found among the latest snapshot's pending rows, which lie in a folder of their own, and the changes
        since. The other rows are not read, except those of the base table as long as there is no snapshot. Nothing from
        before a batch that settled all pending rows is read, unless another writer has since added a batch before it.
        """
        commits = self.commits(before)
        settled = self._settled(commits)
        snap, later = self._since_snapshot(before)
        pending = F.col("status") == schemas.STATUS_PENDING
        if settled and len(commits) - settled[-1] <= len(later):
            base, later = self.spark.createDataFrame([], schemas.STATE), commits[settled[-1] + 1 :]
        else:
            base = self._base(snap)
            if snap is not None:  # snapshots without such folders have null there
                base = base.where(F.coalesce("pending", F.lit(True)))
        return self.newest(base.where(pending), self._read_changes(later), steps, ()).where(pending)

    def _base(self, snap: Commit | None) -> DataFrame:
        if snap is not None:
            return self.spark.read.schema(SNAPSHOT).parquet(self._path("snapshot_state", snap.batch, snap.attempt))
        return self.spark.createDataFrame([], schemas.STATE) if self.base_state is None else self.base_state

    def state(self, before: int | None = None, steps: Sequence[DataFrame] = (), record_fields: Sequence[str | Column] | None = None) -> DataFrame:
        """Current state: the base rows, each replaced by its newest committed change.

        ``steps`` are changes of an open batch, to be applied after those. With ``record_fields`` the records have only
        these fields, given by name or as named expressions over ``payload``, and no others are moved.
        """
        snap, later = self._since_snapshot(before)
        return self.newest(self._base(snap), self._read_changes(later), steps, record_fields)

    @staticmethod
    def newest(
        base: DataFrame, changes: DataFrame | None, steps: Sequence[DataFrame], record_fields: Sequence[str | Column] | None = None
    ) -> DataFrame:
        """Per entity, its last row and, from the last row that has one of its own, its record; base rows of others as they are.

        Of the state's columns, only those that ``base`` has.
        """
        record = F.col("payload")
        if record_fields is not None:
            fields = [F.col(f"payload.{x}").alias(x) if isinstance(x, str) else x for x in record_fields]
            kept = F.struct(*fields) if fields else F.lit(None).cast(schemas.PAYLOAD)
            record = F.when(F.col("payload").isNotNull(), kept) if record_fields else kept
        columns = [c for c in schemas.STATE.fieldNames() if c in base.columns]
        plain = [c for c in columns if c != "payload"]

        def side(rows: DataFrame, batch: Column, step: Column) -> DataFrame:
            own = ~F.coalesce("record_kept", F.lit(False)) if "record_kept" in rows.columns else F.lit(True)
            return rows.select(*plain, F.when(own, F.struct(record.alias("payload"))).alias("own"), batch.alias("batch"), step.alias("step"))

        if changes is None and not steps:
            return base.select(*plain, record.alias("payload")).select(*columns)
        rows = side(base, F.lit(BASE).cast("long"), F.lit(0))
        if changes is not None:
            rows = rows.unionByName(side(changes, F.col("batch"), F.col("step")))
        for i, changed in enumerate(steps):
            rows = rows.unionByName(side(changed, F.lit(OPEN).cast("long"), F.lit(i)))
        entity = Window.partitionBy("entity_id")
        in_order = entity.orderBy("batch", "step")
        last = rows.select(
            *plain,
            F.last("own", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))["payload"].alias("payload"),
            F.lead("batch").over(in_order).isNull().alias("is_last"),
            (F.max("batch").over(entity) == BASE).alias("unchanged"),
        )
        return last.where("is_last or unchanged").select(*columns)

    # Writing

    def write_state_step(self, batch: int, attempt: str, step: int, changed: DataFrame, records_kept: Column | None = None) -> DataFrame:
        """Write one step's changed state rows and return them read back from storage.

        With ``records_kept``, a condition on ``changed``, rows that meet it are written without their record, which stays
        as it is in the state.
        """
        path = self._path("state", batch, attempt, step)
        kept = F.lit(False) if records_kept is None else records_kept
        rows = changed.withColumn("record_kept", kept).withColumn("payload", F.when(~F.col("record_kept"), F.col("payload")))
        rows.select(*CHANGE.fieldNames()).write.mode("errorifexists").parquet(path)
        self._mark("state", batch, attempt)
        return self.spark.read.schema(CHANGE).parquet(path)

    def write_claimed(self, batch: int, attempt: str, rows: DataFrame) -> DataFrame:
        """Write the state rows a batch claims for enrichment and return them read back."""
        path = self._path("claimed", batch, attempt)
        rows.select(*schemas.STATE.fieldNames()).write.mode("errorifexists").parquet(path)
        self._mark("claimed", batch, attempt)
        return self.spark.read.schema(schemas.STATE).parquet(path)

    def write_results(self, batch: int, attempt: str, results: DataFrame) -> DataFrame:
        """Write fetch results, then return them read back, so they are used as written."""
        path = self._path("results", batch, attempt)
        results.write.mode("errorifexists").parquet(path)
        self._mark("results", batch, attempt)
        return self.spark.read.parquet(path)

    def write_log(self, batch: int, attempt: str, rows: DataFrame) -> None:
        rows.select(*LOG.fieldNames()).write.mode("errorifexists").parquet(self._path("log", batch, attempt))
        self._mark("log", batch, attempt)

    def read_log_rows(self, batch: int, attempt: str) -> DataFrame:
        """The log rows one attempt of a batch wrote."""
        return self.spark.read.schema(LOG).parquet(self._path("log", batch, attempt))

    def write_quarantine(self, batch: int, attempt: str, rows: DataFrame) -> None:
        rows.write.mode("errorifexists").parquet(self._path("quarantine", batch, attempt))
        self._mark("quarantine", batch, attempt)

    def compact(self, before: int | None = None) -> int:
        """Write the current state as one snapshot batch; later reads start from it.

        The snapshot is a batch of its own, so readers of earlier batches are
        unaffected and a failed compaction leaves only unpublished folders.
        With ``before``, it covers the batches below that id and comes right
        after them. The event log is left as it is. Returns the snapshot's
        batch id.
        """
        self.refresh()
        batch = self.next_batch(before)
        attempt = self.new_attempt()
        state = self.state(before).withColumn("pending", F.coalesce(F.col("status") == schemas.STATUS_PENDING, F.lit(False)))
        state.write.mode("errorifexists").partitionBy("pending").parquet(self._path("snapshot_state", batch, attempt))
        self._mark("snapshot_state", batch, attempt)
        self.commit(batch, attempt, self.cursor(before), 0, snapshot=True)
        return batch

    def compact_if_due(self, before: int | None = None, every: int = COMPACT_EVERY) -> None:
        """Compact once ``every`` batches, other writers' included, have changed the state since the last snapshot."""
        self.refresh()
        _, later = self._since_snapshot(before)
        if sum(c.steps > 0 for c in later) >= every:
            self.compact(before)

    def commit(
        self,
        batch: int,
        attempt: str,
        cursor: int | None,
        steps: int,
        snapshot: bool = False,
        seqs: tuple[int | None, int | None] = (None, None),
        again: bool = False,
    ) -> None:
        """Publish a batch: after this row is written, readers see all of its folders.

        ``seqs`` are the lowest and highest ``seq`` it logged. A batch that is
        there already is an error, as another writer would lose it, unless
        ``again`` says that the same work is being repeated.
        """
        self.refresh()
        if not again and any(c.batch == batch for c in self.commits()):
            raise BatchTaken(f"another writer has committed batch {batch} of {self.root}")
        kinds = tuple(sorted(self._written.pop((batch, attempt), set())))
        row = [(batch, attempt, cursor, steps, datetime.now(), snapshot, list(kinds), *seqs)]
        self.spark.createDataFrame(row, COMMIT).coalesce(1).write.mode("errorifexists").parquet(
            self._path("commits", batch, attempt)
        )
        known = [c for c in self.commits() if c.batch != batch]
        self._commits = sorted(known + [Commit(batch, attempt, cursor, steps, snapshot, kinds, *seqs)], key=lambda c: c.batch)

    def next_batch(self, before: int | None = None) -> int:
        commits = self.commits(before)
        return commits[-1].batch + 1 if commits else 0
