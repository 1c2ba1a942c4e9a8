"""A keyed Parquet table with atomic batch upserts that write only the changed rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partflow.operators.joins import join_lookup
from partflow.operators.materialize import load_table
from partflow.settings import RANGE_ROWS
from partflow.workspace import (
    create_marker_file,
    list_names,
    generate_token,
    qualify_path,
    remove_own,
)

_MAX_RANGE_BITS = 14


class _Commit(NamedTuple):
    """One write: a batch's delta ('changes') or a compaction from version ``first`` ('merged')."""

    version: int
    kind: str
    first: int
    batch: int
    rows: int
    range_bits: int
    token: str

    @classmethod
    def parse(cls, name: str) -> "_Commit":
        version, kind, *numeric_fields, token = name.split(".")
        return cls(int(version), kind, *map(int, numeric_fields), token)

    def __str__(self) -> str:
        return ".".join(map(str, self))


class StoredTable:
    """A merge-on-read table with one current row per key.

    Each batch writes only its changed rows to a new folder under ``data``, then records that folder
    in ``commits``. Readers see only committed folders, so never a partial batch, and take the
    latest version of each key. Large commits are partitioned by hash range of the ``located_by``
    columns (all keys by default), so lookups can prune partitions.

    When there are more than ``most_commits`` commits, the latest ones of similar size are
    compacted, so a large table is rewritten only when much of it has changed. The writer then
    deletes its own commits that the previous compaction superseded. Concurrent writers are not
    supported.

    A row whose ``live`` column is false is soft-deleted: :meth:`read` excludes it, but later
    batches can still find it with :meth:`lookup`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: list[str],
        located_by: list[str] | None = None,
        most_commits: int = 16,
    ) -> None:
        self._spark = spark
        self._schema = StructType.fromDDL(f"{schema}, _version BIGINT")
        self._located_by = located_by or keys
        self._most_commits = most_commits
        self._own_commits: set[_Commit] = set()
        self.folder = qualify_path(spark, folder)
        self.keys = keys
        self.columns = self._schema.names[:-1]

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        return max((commit.batch for commit in self._commits()), default=None)

    def next_batch(self) -> int:
        """Return the next unused batch ID."""
        return (self.last_batch() or 0) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding soft-deleted rows."""
        commits = self._live_commits()
        df = self._latest(self._load(commits), commits).drop("_version")
        return df.where("live").drop("live") if "live" in self.columns else df

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows matching ``keys_df`` on its columns, even if soft-deleted."""
        commits = self._live_commits()
        df = self._load(commits, keys_df)
        if commits:
            is_full_key = set(keys_df.columns) == set(self.keys)
            df = join_lookup(
                df, keys_df, keys_df.columns, "left_semi", hot_keys=not is_full_key
            )
        return self._latest(df, commits).drop("_version")

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by a recent batch."""
        commits = [
            c for c in self._commits() if (c.batch, c.kind) == (batch_id, "changes")
        ]
        return self._latest(self._load(commits), commits)

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. Already committed batches are skipped."""
        if not self.has(batch_id):
            self._add(batch_id, df)

    def amend(self, df: DataFrame) -> None:
        """Upsert ``df`` on top of the latest batch without consuming a new batch ID."""
        self._add(self.last_batch(), df)

    def _add(self, batch_id: int, df: DataFrame) -> None:
        commits = self._live_commits()
        version = commits[-1].version + 1 if commits else 0
        df = df.withColumn("_version", lit(version))
        commits.append(self._write(df, version, "changes", version, batch_id))
        if len(commits) <= self._most_commits:
            return
        older, to_compact = commits[:-2], commits[-2:]
        while older and older[-1].rows <= 2 * sum(commit.rows for commit in to_compact):
            to_compact.insert(0, older.pop())
        compacted = self._latest(self._load(to_compact), to_compact)
        commits.append(
            self._write(compacted, version, "merged", to_compact[0].first, batch_id)
        )
        for commit in self._own_commits - set(commits):
            remove_own(self._spark, f"{self.folder}/commits/{commit}", commit.token)
            remove_own(self._spark, self._data(commit.token), commit.token)
            self._own_commits.remove(commit)

    def _write(
        self, df: DataFrame, version: int, kind: str, first_version: int, batch_id: int
    ) -> _Commit:
        """Write and commit ``df``.

        The row count is known only after writing, so large outputs are then rewritten,
        partitioned by hash range.
        """
        token = generate_token()
        observation = Observation()
        typed = df.select(self._schema.names).to(self._schema)
        typed.observe(observation, count("*").alias("rows")).write.parquet(
            self._data(token)
        )
        row_count = observation.get["rows"]
        range_bits = min(
            (row_count // RANGE_ROWS.of(self._spark)).bit_length(), _MAX_RANGE_BITS
        )
        if range_bits:
            staging_token, token = token, generate_token()
            staged = load_table(self._spark, self._schema, self._data(staging_token))
            partitioned = staged.withColumn("range", self._range(range_bits)).hint(
                "rebalance", "range"
            )
            partitioned.write.parquet(self._data(token), partitionBy="range")
            remove_own(self._spark, self._data(staging_token), staging_token)
        commit = _Commit(
            version, kind, first_version, batch_id, row_count, range_bits, token
        )
        create_marker_file(self._spark, f"{self.folder}/commits/{commit}")
        self._own_commits.add(commit)
        return commit

    def _load(
        self, commits: list[_Commit], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Load the commits' rows, pruning partitions to the hash ranges of ``keys_df`` if given."""
        max_bits = max((commit.range_bits for commit in commits), default=0)
        range_ids = range(2**max_bits)
        if max_bits and keys_df is not None:
            range_ids = [
                row[0]
                for row in keys_df.select(self._range(max_bits)).distinct().collect()
            ]
        folders = []
        for commit in commits:
            folder = self._data(commit.token)
            if commit.range_bits:
                names = {
                    f"range={range_id >> max_bits - commit.range_bits}"
                    for range_id in range_ids
                }
                folders += [
                    f"{folder}/{n}"
                    for n in list_names(self._spark, folder)
                    if n in names
                ]
            else:
                folders.append(folder)
        if not folders:
            return self._spark.createDataFrame(
                to_arrow_schema(self._schema).empty_table()
            )
        return load_table(self._spark, self._schema, *folders)

    def _latest(self, df: DataFrame, commits: list[_Commit]) -> DataFrame:
        if len(commits) > 1:
            value_columns = (
                name for name in self._schema.names if name not in self.keys
            )
            latest_values = (
                max_by(name, "_version").alias(name) for name in value_columns
            )
            # Keys are unique per file, so partial aggregation before the shuffle would not help.
            df = df.repartition(*self.keys).groupBy(self.keys).agg(*latest_values)
        return df.select(self._schema.names)

    def _range(self, bits: int) -> Column:
        columns = (
            col(name).cast(self._schema[name].dataType) for name in self._located_by
        )
        return shiftrightunsigned(xxhash64(*columns), 64 - bits)

    def _commits(self) -> list[_Commit]:
        return sorted(
            map(_Commit.parse, list_names(self._spark, f"{self.folder}/commits"))
        )

    def _live_commits(self) -> list[_Commit]:
        """Return the commits not superseded by a compaction, oldest first."""
        live_commits: list[_Commit] = []
        for commit in reversed(self._commits()):
            if not live_commits or commit.version < live_commits[0].first:
                live_commits.insert(0, commit)
        return live_commits

    def _data(self, token: str) -> str:
        return f"{self.folder}/data/{token}"
