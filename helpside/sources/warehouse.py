"""The folder layout of the output warehouse."""

from pyspark.sql import DataFrame, SparkSession

from helpside import schemas
from helpside.schemas import with_lineage_columns
from helpside.sources import filesystem
from helpside.sources.csv_export import CsvExport
from helpside.sources.inputs import Seasons
from helpside.sources.tables import (
    AppendTable,
    KeyedTable,
    SeasonTable,
    Table,
    read_table_definition,
)
from helpside.workspace import get_unique_path

# The label of a commit that imports externally collected rows.
IMPORT = "import"

_TABLE_CLASSES = {
    cls.__name__: cls
    for cls in (Table, AppendTable, KeyedTable, SeasonTable, CsvExport)
}


class Warehouse:
    """The tables, streaming state and models that jobs store under one root folder.

    Attributes:
        rosters: the raw rosters, upserted by season and division.
        defender_files: the raw matchup rows, upserted by season and defender.
        consolidated: the latest copy of each defender file across all sources, with its lineage.
        players, matchups, stats: the published tables; Parquet, or CSV with ``as_csv``.
    """

    def __init__(self, spark: SparkSession, root: str, as_csv: bool = False):
        self.spark = spark
        self.root = root
        self.rosters = KeyedTable(
            spark,
            f"{root}/raw/rosters",
            schemas.ROSTER_STORE_SCHEMA,
            schemas.ROSTER_KEY,
        )
        self.defender_files = KeyedTable(
            spark,
            f"{root}/raw/defender_files",
            schemas.DEFENDER_STORE_SCHEMA,
            schemas.FILE_KEY,
            schemas.FILE_VERSION_COLUMNS,
        )
        self.consolidated = KeyedTable(
            spark,
            f"{root}/raw/consolidated",
            schemas.CONSOLIDATED_SCHEMA,
            schemas.FILE_KEY,
            schemas.COPY_VERSION_COLUMNS,
        )

        def open_published_table(
            name: str, fields: tuple[schemas.Field, ...]
        ) -> SeasonTable:
            if as_csv:
                return CsvExport(spark, f"{root}/csv/{name}", fields)
            return SeasonTable(
                spark, f"{root}/tables/{name}", schemas.schema_from_fields(fields)
            )

        self.players = open_published_table("players", schemas.PLAYERS_FIELDS)
        self.matchups = open_published_table("matchups", schemas.MATCHUPS_FIELDS)
        self.stats = open_published_table("stats", schemas.STATS_FIELDS)

    @classmethod
    def scratch(cls, spark: SparkSession, as_csv: bool = False) -> "Warehouse":
        """Create an empty warehouse in the session's shared folder."""
        return cls(spark, get_unique_path(spark, "warehouse"), as_csv)

    @property
    def published(self) -> dict[str, SeasonTable]:
        """The three published tables by name."""
        return {"players": self.players, "matchups": self.matchups, "stats": self.stats}

    def stream_dir(self, name: str) -> str:
        """Return the folder for the checkpoint and tables of the streaming job ``name``."""
        return f"{self.root}/streams/{name}"

    def new_model_dir(self, name: str) -> str:
        """Return an unused folder for the next fitted version of the model ``name``."""
        return filesystem.get_next_numbered_path(
            self.spark, f"{self.root}/models/{name}/version="
        )[1]

    def raw_roster(self, seasons: Seasons = None) -> DataFrame:
        """Read the stored rosters without lineage columns, so that duplicate rows compare equal."""
        return self.rosters.read_repeatedly(list(schemas.RAW_ROSTER_SCHEMA), seasons)

    def rows_to_publish(self, seasons: Seasons = None) -> DataFrame:
        """Read the stored matchup rows, selecting only the columns needed for publishing."""
        columns = [
            name
            for name in schemas.RAW_MATCHUPS_SCHEMA
            if name not in schemas.UNPUBLISHED_COLUMNS
        ]
        return self.defender_files.read_repeatedly(columns, seasons)

    def import_rosters(self, raw_roster: DataFrame) -> None:
        """Initialize the roster table from externally collected rows, replacing its contents."""
        self.rosters.replace_all(
            with_lineage_columns(raw_roster, schemas.ROSTER_LINEAGE_SCHEMA), IMPORT
        )

    def import_defender_files(self, raw_matchups: DataFrame) -> None:
        """Initialize the defender table from externally collected rows, replacing its contents."""
        self.defender_files.replace_all(
            with_lineage_columns(raw_matchups, schemas.FILE_LINEAGE_SCHEMA), IMPORT
        )

    def save(self, name: str, df: DataFrame, seasons: Seasons = None) -> Table:
        """Save a report or auxiliary table at ``name``, replacing ``seasons`` (all if None)."""
        table_class = SeasonTable if "season" in df.columns else Table
        table = table_class(self.spark, f"{self.root}/{name}", dict(df.dtypes))
        if seasons is None:
            table.replace_all(df)
        else:
            table.replace(df, seasons)
        return table

    def load(self, name: str) -> DataFrame:
        """Read the current rows of the table at ``name``, regardless of which job wrote it."""
        path = f"{self.root}/{name}"
        definition = read_table_definition(self.spark, path)
        return _TABLE_CLASSES[definition.pop("kind")](
            self.spark, path, **definition
        ).read()
