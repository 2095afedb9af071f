"""Merge-on-read upserts on plain Parquet that write and shuffle only the batch, not the table.

Ids are random, so any sizeable batch touches every file of a table, and copy-on-write would
rewrite everything. A keyed table is instead a Parquet table partitioned into a base and subsequent
change commits, and reads return the latest row per key. Once enough changes have accumulated, they
are compacted into a new base.

A commit is visible only once it has a `_SUCCESS` marker, and is immutable from then on. A failed
write therefore leaves the table unchanged. A writer deletes its own commits once they are two
bases old, so a reader has the interval between two compactions to finish.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import DateType, IntegerType, LongType, StructType

from tallyhouse.datasets import LOADED_AT, Dataset
from tallyhouse.functions.times import DateFilter, as_date
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.joins import union_by_name, semi_join_keys, anti_join_keys
from tallyhouse.session import table_writer
from tallyhouse.sources.buckets import bucket_count, read_buckets, write_buckets
from tallyhouse.sources.files import SUCCESS_MARKER_OPTIONS, Folder
from tallyhouse.sources.tables import conform_to_schema, add_string_field
from tallyhouse.sources.workspace import create_small_dataframe

# Sign of a change row: 1 if the row is added to the table, -1 if it is removed.
SIGN_COLUMN = "_sign"

# Commit kinds. A base overwrites the table and a fold compacts it without changing its contents.
# A delta, unlike a change, also includes the before-image of every row it replaces.
_BASE = "base"
_FOLD = "fold"
_CHANGE = "change"
_DELTA = "delta"
_KEY_HASH, _DATE = "_key_hash", "_date"
_LINEAGES = "_lineages"

# Maximum number of ids to push down to the Parquet reader. More would hit nearly every row group.
_MAX_PUSHDOWN_IDS = 100


class _Commit(NamedTuple):
    """Metadata for one write. `buckets` is 0 for a change or a delta, and `label` may be empty."""

    number: int
    kind: str
    buckets: int
    label: str

    @classmethod
    def named(cls, name: str) -> _Commit:
        version, kind, num_buckets, label = name.removeprefix("part=").split("-", 3)
        return cls(int(version), kind, int(num_buckets), label)

    @property
    def name(self) -> str:
        return f"part={self.number:09d}-{self.kind}-{self.buckets}-{self.label}"


class KeyedTable:
    """A single-writer table with one row per key.

    A change may have a label, such as a batch name, that acts as an idempotency key. The change is
    skipped if its label has been committed since the table was last replaced, which makes a job
    safe to retry even when it increments totals or updates several tables.

    Null is a valid key value, except in `id_column`: a high-cardinality key column in which null
    raises an error. The base is bucketed by that column, or by a hash of the key if there is none,
    so that looking up a batch's keys shuffles only the batch. If `dated_by` is set, each bucket is
    sorted by the date of that column, so that `read_dates` can skip other dates.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str],
        *,
        id_column: str | None = None,
        dated_by: str | None = None,
        max_changes: int = 24,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.id_column = id_column
        self.dated_by = dated_by
        self.max_changes = max_changes
        self._bucket_column = id_column or _KEY_HASH
        self._bucket_value = id_column or f"xxhash64({', '.join(self.keys)})"
        self._opened: dict[_Commit, DataFrame] = {}

    @classmethod
    def of(cls, dataset: Dataset, folder: Folder) -> KeyedTable:
        """Return a table for a dataset's rows and their load timestamps, keyed by id."""
        time_column = "timestamp" if "timestamp" in dataset.columns else None
        return cls(
            folder,
            dataset.raw_schema,
            [dataset.key],
            id_column=dataset.key,
            dated_by=time_column,
        )

    def exists(self) -> bool:
        return bool(self._live_parts())

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with `only` on its key columns."""
        return self._current(only).select(*self.schema.names)

    def read_dates(self, date_filter: DateFilter) -> DataFrame:
        """Read the current rows whose date matches `date_filter`."""
        return (
            self._current(None)
            .filter(date_filter(col(_DATE)))
            .select(*self.schema.names)
        )

    def version(self) -> int:
        """Return the table version, which increases with every write."""
        return max((commit.number for commit in self._finished_parts()), default=0)

    def origin(self) -> int:
        """Return the version at which the table was created or last replaced; 0 before creation."""
        return self._lineage(self._live_parts())["origin"]

    def last_label(self) -> str:
        """Return the label of the latest commit, ignoring compactions."""
        return [
            "",
            *(
                commit.label
                for commit in self._finished_parts()
                if commit.kind != _FOLD
            ),
        ][-1]

    def changes_since(self, version: int) -> DataFrame | None:
        """Return the rows added and removed after `version`, with `SIGN_COLUMN`.

        Returns None if the change feed is incomplete: after `replace`, `upsert` or commit deletion.
        """
        versions = {_Commit.named(name).number for name in self.folder.names()}
        commits = [
            c for c in self._finished_parts() if c.number > version and c.kind != _FOLD
        ]
        is_contiguous = version in versions and versions.issuperset(
            range(version, max(versions))
        )
        if not is_contiguous or any(commit.kind != _DELTA for commit in commits):
            return None
        return self._scan(commits).select(*self.schema.names, SIGN_COLUMN)

    def high_water_mark(self) -> datetime | None:
        """Return the maximum load timestamp from the base onward, or None for an empty table.

        The result is checkpointed for the latest commit, so the next call scans only newer commits.
        """
        commits = self._live_parts()
        checkpoint_dir = self.folder / "_marks"
        checkpoints = set(checkpoint_dir.names())
        start = max(
            (i + 1 for i, commit in enumerate(commits) if commit.name in checkpoints),
            default=0,
        )
        watermark = (
            checkpoint_dir.read_record(commits[start - 1].name)[LOADED_AT]
            if start
            else ""
        )
        if commits[start:]:
            max_loaded_at = self._scan(commits[start:]).agg(F.max(LOADED_AT)).first()[0]
            watermark = max(
                watermark, max_loaded_at.isoformat() if max_loaded_at else ""
            )
            checkpoint_dir.write_record(commits[-1].name, {LOADED_AT: watermark})
        return datetime.fromisoformat(watermark) if watermark else None

    def obsolete_folders(self) -> list[str]:
        """List the directories new readers no longer need, for a retention policy to expire."""
        base_name = min((commit.name for commit in self._live_parts()), default="")
        return [
            (self.folder / name).path
            for name in self.folder.names()
            if name < base_name
        ]

    def create_if_missing(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either from `df` or empty."""
        if not self.exists():
            self.replace(self.read() if df is None else df)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with `df` (one row per key) and reset the label history."""
        self._write(
            conform_to_schema(df, self.schema).withColumn(SIGN_COLUMN, lit(1)),
            _BASE,
            label,
        )

    def upsert(
        self, df: DataFrame, label: str = "", removing: DataFrame | None = None
    ) -> None:
        """Insert or update the rows in `df`, which must have one row per key.

        Keys in `removing` are deleted unless they also appear in `df`. No key lookup is needed.
        """
        changes = [conform_to_schema(df, self.schema).withColumn(SIGN_COLUMN, lit(1))]
        if removing is not None:
            changes.append(removing.select(*self.keys, lit(-1).alias(SIGN_COLUMN)))
        self._commit(union_by_name(changes), _CHANGE, label)

    def keep_greatest(
        self, df: DataFrame, precedence: Sequence[str], label: str = ""
    ) -> DataFrame:
        """Merge `df`, keeping the greatest row per key by `precedence` (all non-key columns).

        Returns the added and removed rows, with `SIGN_COLUMN`.
        """
        return self._merge(
            df, precedence, "greatest(before, arrived)", label, touched=df
        )

    def accumulate(self, deltas: DataFrame, label: str, count: str) -> DataFrame:
        """Add `deltas` to the stored totals per key, deleting keys whose `count` column reaches 0.

        Returns the added and removed rows, with `SIGN_COLUMN`.
        """
        value_columns = [name for name in self.schema.names if name not in self.keys]
        sums = deltas.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )
        total_exprs = {
            name: f"nvl(before.{name}, 0) + nvl(arrived.{name}, 0)"
            for name in value_columns
        }
        struct_fields = ", ".join(
            f"{expr} AS {name}" for name, expr in total_exprs.items()
        )
        merge_expr = f"IF({total_exprs[count]} > 0, struct({struct_fields}), NULL)"
        return self._merge(sums, value_columns, merge_expr, label, touched=deltas)

    def _merge(
        self,
        df: DataFrame,
        value_columns: Sequence[str],
        merge_expr: str,
        label: str,
        touched: DataFrame,
    ) -> DataFrame:
        """Commit a delta for the keys in `touched` whose struct of `value_columns` changes.

        The SQL expression `merge_expr` computes the new struct from the stored one (`before`) and
        the key's greatest one in `df` (`arrived`). A null result deletes the key.
        """
        lookup_keys = touched.selectExpr(
            f"{self._bucket_value} AS {self._bucket_column}"
        )
        image_expr = f"struct({', '.join(value_columns)})"
        existing_df = self._look_up(lookup_keys).selectExpr(
            *self.keys, f"struct(part, {SIGN_COLUMN}, {image_expr} AS image) AS stored"
        )
        incoming_df = conform_to_schema(df, self.schema).selectExpr(
            *self.keys, f"{image_expr} AS arrived"
        )
        changes = (
            union_by_name([existing_df, incoming_df])
            .groupBy(*self.keys)
            .agg(
                F.expr(
                    f"IF(max(stored).{SIGN_COLUMN} > 0, max(stored).image, NULL) AS before"
                ),
                F.expr("max(arrived) AS arrived"),
            )
            .selectExpr("*", f"{merge_expr} AS after")
            .filter("before IS DISTINCT FROM after")
            .selectExpr(
                *self.keys,
                f"explode(map(-1, before, 1, after)) AS ({SIGN_COLUMN}, image)",
            )
            .filter("image IS NOT NULL")
            .select(*self.keys, "image.*", SIGN_COLUMN)
        )
        return self._scan(self._commit(changes, _DELTA, label)).select(
            *self.schema.names, SIGN_COLUMN
        )

    def _look_up(self, lookup_keys: DataFrame) -> DataFrame:
        """Return all stored row versions whose bucket column value is in `lookup_keys`."""
        commits = self._live_parts()
        if (
            commits
            and self.id_column
            and len(id_rows := lookup_keys.take(_MAX_PUSHDOWN_IDS + 1))
            <= _MAX_PUSHDOWN_IDS
        ):
            return self._scan(commits).filter(
                col(self.id_column).isin([row[0] for row in id_rows])
            )
        return self._scan(commits, lookup_keys)

    def _commit(self, changes: DataFrame, kind: str, label: str) -> list[_Commit]:
        """Write `changes` unless `label` is already committed; return the commit if it exists."""
        completed_commits = self._finished_parts()
        active_commits = _get_commits_from_base(completed_commits)
        if not active_commits:
            return [self._write(changes.filter(col(SIGN_COLUMN) > 0), _BASE, label)]
        lineage = self._lineage(active_commits)
        if label in lineage["labels"]:
            return [
                c for c in completed_commits if c.label == label and c.kind != _FOLD
            ][-1:]
        if len(active_commits) > self.max_changes:
            lineage_name = f"through{active_commits[-1].number}"
            (self.folder / _LINEAGES).write_record(lineage_name, lineage)
            self._write(
                self.read().withColumn(SIGN_COLUMN, lit(1)), _FOLD, lineage_name
            )
        return [self._write(changes, kind, label)]

    def _lineage(self, active_commits: Sequence[_Commit]) -> dict:
        """Return `origin` and the `labels` since. A compaction's label names its lineage record."""
        base_lineage = {
            "origin": active_commits[0].number if active_commits else 0,
            "labels": [],
        }
        if active_commits and active_commits[0].kind == _FOLD:
            base_lineage = (self.folder / _LINEAGES).read_record(
                active_commits[0].label
            )
        labels = [c.label for c in active_commits if c.label and c.kind != _FOLD]
        return {**base_lineage, "labels": base_lineage["labels"] + labels}

    def _write(self, df: DataFrame, kind: str, label: str) -> _Commit:
        df = df.select(*self.schema.names, SIGN_COLUMN)
        if self.id_column is None:
            df = df.withColumn(_KEY_HASH, F.expr(self._bucket_value))
        else:
            error_expr = f"raise_error('{self.id_column} must not be null')"
            df = df.filter(f"IF({self.id_column} IS NULL, {error_expr}, true)")
        if self.dated_by is not None:
            df = df.withColumn(_DATE, as_date(self.dated_by))
        num_buckets = bucket_count(df) if kind in (_BASE, _FOLD) else 0
        version = 1 + max(
            (_Commit.named(name).number for name in self.folder.names()), default=0
        )
        commit = _Commit(version, kind, num_buckets, label)
        target = (self.folder / commit.name).create_as_own()
        if not num_buckets:
            table_writer(df).options(**SUCCESS_MARKER_OPTIONS).parquet(
                target.path, "append"
            )
            return commit
        expired_paths = self.obsolete_folders()
        sort_column = _DATE if self.dated_by else self._bucket_column
        write_buckets(df, target, self._bucket_column, num_buckets, sort_column)
        for path in expired_paths:
            Folder(self.folder.spark, path).remove_if_own()
        return commit

    def _current(self, only: DataFrame | None) -> DataFrame:
        commits = self._live_parts()
        if len(commits) <= 1:
            return self._scan(commits, only)
        if only is not None:
            return self._latest(self._scan(commits, only))
        base_df = self._scan(commits[:1])
        changes = self._scan(commits[1:])
        unchanged_df = anti_join_keys(
            base_df, changes.select(*self.keys), self.id_column
        )
        return union_by_name([unchanged_df, self._latest(changes)])

    def _finished_parts(self) -> list[_Commit]:
        return [_Commit.named(name) for name in self.folder.finished_names()]

    def _live_parts(self) -> list[_Commit]:
        return _get_commits_from_base(self._finished_parts())

    def _scan(
        self, commits: Sequence[_Commit], only: DataFrame | None = None
    ) -> DataFrame:
        """Read the commits' rows with `SIGN_COLUMN` and a `part` column giving the commit order."""
        file_schema = StructType(list(self.schema)).add(SIGN_COLUMN, IntegerType())
        if self.id_column is None:
            file_schema.add(_KEY_HASH, LongType())
        if self.dated_by is not None:
            file_schema.add(_DATE, DateType())
        schema = add_string_field(file_schema, "part")
        if not commits:
            return create_small_dataframe(self.folder.spark, [], schema)
        scans = []
        if (base := commits[0]).buckets:
            if base not in self._opened:
                folder = self.folder / base.name
                bucket_column = self._bucket_column
                self._opened = {
                    base: read_buckets(folder, file_schema, bucket_column, base.buckets)
                }
            scans.append(self._opened[base].withColumn("part", lit("")))
        if paths := [
            (self.folder / commit.name).path for commit in commits if not commit.buckets
        ]:
            reader = self.folder.spark.read.schema(schema).option(
                "basePath", self.folder.path
            )
            scans.append(reader.parquet(*paths))
        if only is not None:
            scans = [semi_join_keys(df, only, self._bucket_column) for df in scans]
        return union_by_name(scans)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_df = top_n_per_key(
            versions_df, self.keys, [desc("part"), desc(SIGN_COLUMN)]
        )
        return latest_df.filter(col(SIGN_COLUMN) > 0)


def _get_commits_from_base(commits: list[_Commit]) -> list[_Commit]:
    """Return the latest base or compaction commit and all commits after it."""
    base_indices = [
        i for i, commit in enumerate(commits) if commit.kind in (_BASE, _FOLD)
    ]
    return commits[base_indices[-1] :] if base_indices else []
