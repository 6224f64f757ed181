"""Data lake of Parquet datasets, partitioned by symbol and day, that retain every archived record."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.sql import as_utc, exprs, literal
from tickloom.functions.times import in_range, utc_date
from tickloom.market import CALCULATED, OFFICIAL, RECONCILED
from tickloom.schemas import Schema
from tickloom.sources.datasets import Dataset

# Dataset prefixes. raw/ is reserved for vendor data, so candles built from ticks must be stored elsewhere.
TICK_PREFIX = "raw/ticks"
CANDLE_PREFIXES = {
    OFFICIAL: "raw/candles",
    CALCULATED: "calculated/candles",
    RECONCILED: "reconciled/candles",
}

# Spark percent-encodes these characters in partition directory names, so each takes three characters. A symbol that
# is not a usable directory name (empty, too long or not printable ASCII) is replaced by "~" and its MD5 hash.
# The data files keep the original symbol.
ESCAPED_CHAR_PATTERN = r"""["#%'*/:=?\\\[\]^{]"""
MAX_PARTITION_VALUE_LENGTH = 255 - len("symbol=")
VALID_PARTITION_VALUE_PATTERN = rf"\A(?!~)[ -~]{{1,{MAX_PARTITION_VALUE_LENGTH}}}\z"
IS_VALID_PARTITION_VALUE = f"regexp_replace(exact_symbol, {literal(ESCAPED_CHAR_PATTERN)}, '%00') RLIKE {literal(VALID_PARTITION_VALUE_PATTERN)}"

DAY_PARTITIONS = {
    "symbol": f"if({IS_VALID_PARTITION_VALUE}, exact_symbol, concat('~', md5(exact_symbol)))",
    "year": f"lpad(string(year({utc_date('ts')})), 4, '0')",
    "month": f"lpad(string(month({utc_date('ts')})), 2, '0')",
    "day": f"lpad(string(day({utc_date('ts')})), 2, '0')",
}
CANDLE_PARTITIONS = {**DAY_PARTITIONS, "interval": "bar_interval", "source": "source"}

# Write cost is dominated by the number of partition directories, so spread even small writes across all cores.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


@dataclass(frozen=True)
class LakeDataset:
    """A dataset of one record type, stored under ``<root>/<prefix>``."""

    spark: SparkSession
    root: str
    prefix: str
    schema: Schema
    folders: Mapping[str, str]

    @property
    def path(self) -> str:
        """The dataset's base directory."""
        return f"{self.root}/{self.prefix}"

    @cached_property
    def dataset(self) -> Dataset:
        """The underlying ``Dataset``, which stores the ``symbol`` column as ``exact_symbol``."""
        schema = {
            ("exact_symbol" if name == "symbol" else name): dtype
            for name, dtype in self.schema.items()
        }
        options = {
            "order": ("exact_symbol", "ts"),
            "lanes": 1,
            "settings": WRITE_SETTINGS,
            "time_column": "ts",
        }
        return Dataset(
            self.spark, self.path, schema, self.folders, many_folders=True, **options
        )

    def append(
        self,
        df: DataFrame,
        retry_since: datetime | None = None,
        *,
        file_key: str | None = None,
    ) -> None:
        """Append records, writing one file per partition and ``file_key``, or several if too large for one task."""
        self.dataset.append(
            df.withColumnRenamed("symbol", "exact_symbol"),
            retry_since,
            file_key=file_key,
        )

    def read(self, *columns: str) -> DataFrame:
        """Read all records, adding a ``folder`` column with the partition path relative to the lake root.

        Pass ``columns`` if only some are needed: Spark cannot prune columns when tasks read the files directly.
        """
        return self._read("", columns)

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read records with ``start <= ts < end`` without listing the partitions of other days."""
        if as_utc(end) <= as_utc(start):
            raise ValueError("end must be after start")
        day_glob = _build_day_glob(
            as_utc(start).date(), (as_utc(end) - timedelta(microseconds=1)).date()
        )
        return self._read(f"symbol=*/{day_glob}").filter(in_range("ts", start, end))

    def merge_days(self, cutoff_date: date) -> int:
        """Compact small files in partitions dated before ``cutoff_date`` and return the number of files replaced.

        Safe to run while archivers are writing. Late records for a compacted day are picked up by the next compaction.
        """
        date_expr = "regexp_replace(_folder, '.*/year=([^/]*)/month=([^/]*)/day=([^/]*)/.*', '$1-$2-$3')"
        return self.dataset.tree.merge(
            f"{date_expr} < {literal(cutoff_date.isoformat())}", self.dataset.order
        )

    def _read(self, pattern: str, columns: Sequence[str] = ()) -> DataFrame:
        columns = columns or list(self.schema)
        directory = self.dataset.tree
        required_columns = {"exact_symbol", *self.folders, *columns}
        pruned_directory = replace(
            directory,
            schema={
                name: dtype
                for name, dtype in directory.schema.items()
                if name in required_columns
            },
        )
        path_segments = ", ".join(f"'/{name}=', `{name}`" for name in self.folders)
        derived_columns = exprs(
            folder=f"concat({literal(self.prefix)}, {path_segments})",
            symbol="exact_symbol",
        )
        return (
            pruned_directory.rows(pattern)
            .withColumns(derived_columns)
            .select(*columns, "folder")
        )


def _build_day_glob(start_date: date, end_date: date) -> str:
    """Build a glob matching the day partitions from ``start_date`` to ``end_date``, inclusive."""
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    month_globs = []
    for (year, month), month_days in groupby(
        days, key=lambda day: (day.year, day.month)
    ):
        day_numbers = ",".join(f"{day.day:02d}" for day in month_days)
        month_globs.append(f"year={year:04d}/month={month:02d}/day={{{day_numbers}}}")
    return "{" + ",".join(month_globs) + "}"
