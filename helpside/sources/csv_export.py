"""CSV export of the published tables, using their public column headers."""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, nullif, when

from helpside.functions.hashing import row_hash
from helpside.functions.measures import sum_columns, total
from helpside.schemas import Field, to_ddl, schema_from_fields
from helpside.sources import filesystem
from helpside.sources.tables import SeasonTable

# Escape embedded quotes by doubling them (standard CSV), and preserve whitespace around names.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MANIFEST_FILE = "_MANIFEST.json"
_MANIFEST = pa.schema(
    {
        "season": pa.string(),
        "header": pa.string(),
        "n_rows": pa.int64(),
        "n_empty": pa.int64(),
    }
)


class ExportMismatchError(RuntimeError):
    """Raised when the exported files do not match the rows that were written."""


class CsvExport(SeasonTable):
    """A CSV table partitioned by season.

    A write is committed only after its files have been read back and verified. The verification
    results are stored as a manifest in each partition folder.
    """

    # Partition by a copy of the season column, so that the original stays in the data files.
    folder_key = "for_season"

    def __init__(self, spark: SparkSession, path: str, fields: Sequence[Sequence[str]]):
        self.fields = tuple(map(Field._make, fields))
        self.headers = {field.name: field.header for field in self.fields}
        super().__init__(
            spark, path, {**schema_from_fields(self.fields), "season": "string"}
        )

    @property
    def definition(self) -> dict:
        """The CSV fields. If they omit the season, it is derived from the partition path."""
        return {"fields": self.fields}

    def contents(self) -> DataFrame:
        """Return the header line, row count and empty-field count of each non-empty season."""
        manifests = [
            json.loads(filesystem.read_text(self.spark, path))
            for folder in self.folders().values()
            for path in filesystem.glob(self.spark, f"{folder}/{_MANIFEST_FILE}")
        ]
        return self.spark.createDataFrame(pa.Table.from_pylist(manifests, _MANIFEST))

    def _write(self, df: DataFrame, folder: str) -> None:
        metrics = Observation()
        observed_df = df.withColumn(self.folder_key, col("season")).observe(
            metrics, *self._sums()
        )
        public_columns = [
            col(name).alias(header) for name, header in self.headers.items()
        ]
        export_df = observed_df.select(*public_columns, self.folder_key)
        export_df.write.partitionBy(self.folder_key).csv(
            folder, header=True, emptyValue="", **_CSV_OPTIONS
        )
        folders = self.season_folders(folder)
        for manifest in self._verify(metrics.get, list(folders.values())):
            path = f"{folders[manifest['season']]}/{_MANIFEST_FILE}"
            filesystem.write_text(self.spark, path, json.dumps(manifest))

    def _verify(self, expected: dict, folders: Sequence[str]) -> list[dict]:
        """Verify the files against the metrics observed during the write; return the manifests."""
        grouped = self._lines(folders).groupBy(
            col(self.folder_key).alias("label"), "header"
        )
        summaries = grouped.agg(*self._sums()).collect()
        actual = [summary for summary in summaries if summary.header is None]
        headers = {summary.header for summary in summaries} - {None}
        has_mismatch = any(
            sum(int(row[name]) for row in actual) != expected[name] for name in expected
        )
        if has_mismatch or headers - {",".join(self.headers.values())}:
            raise ExportMismatchError(
                f"The files written to {self.path} differ from the table."
            )
        return [
            {
                "season": row.label,
                "header": header,
                "n_rows": row.n_rows,
                "n_empty": row.n_empty,
            }
            for row in actual
            for header in headers
        ]

    def _sums(self) -> list[Column]:
        # CSV cannot distinguish an empty string from null.
        values = [
            nullif(col(name), lit("")) if dtype == "string" else col(name)
            for name, dtype, _ in self.fields
        ]
        return [
            count("*").alias("n_rows"),
            total(sum_columns(value.isNull().cast("int") for value in values)).alias(
                "n_empty"
            ),
            total(row_hash([*values, self.folder_key]).cast("decimal(20,0)")).alias(
                "checksum"
            ),
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self._lines(folders).where(col("header").isNull()).select(*self.schema)

    def _lines(self, folders: Sequence[str]) -> DataFrame:
        """Read all CSV lines as typed rows. Header lines keep their text in ``header``."""
        string_schema = to_ddl(
            dict.fromkeys([*self.headers, self.folder_key], "string")
        )
        reader = self.spark.read.options(
            basePath=self.path, multiLine=True, **_CSV_OPTIONS
        )
        numeric_field = next(field for field in self.fields if field.dtype != "string")
        is_header = col(numeric_field.name) == numeric_field.header
        typed_columns = {
            name: col(name).try_cast(dtype) for name, dtype, _ in self.fields
        }
        header = when(is_header, concat_ws(",", *self.headers))
        raw_df = reader.csv(list(folders), string_schema)
        return raw_df.withColumns(
            {"season": col(self.folder_key), **typed_columns, "header": header}
        )
