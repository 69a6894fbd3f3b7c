"""Read raw source files: `ratings.dat`, `movies.dat` and `users.dat` in one directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelwise import schemas
from reelwise.scratch import new_scratch_folder
from reelwise.sources import delimited
from reelwise.sources.export import Export

# Maps each source to the export table that archives its raw lines.
LINE_TABLES = {
    "ratings": "rating_lines",
    "movies": "movie_lines",
    "users": "user_lines",
}
SOURCES = tuple(LINE_TABLES)


@dataclass(frozen=True)
class Delivery:
    """Reader for raw sources, each of which is a single file or a directory of files."""

    spark: SparkSession
    folder: str
    catalog_encoding: str = delimited.LATIN_1

    def path(self, source: str) -> str:
        """Return the path of a source."""
        return f"{self.folder}/{source}.dat"

    def encoding(self, source: str) -> str:
        """Return the source's encoding. Only the movie catalog, which contains titles, may be non-UTF-8."""
        return self.catalog_encoding if source == "movies" else delimited.UTF_8

    def lines(self, source: str) -> DataFrame:
        """Read the source's non-blank lines."""
        return delimited.read_lines(
            self.spark, self.path(source), self.encoding(source)
        )

    def scan(self, source: str) -> DataFrame:
        """Parse the source with its declared schema, flagging corrupt records."""
        return delimited.parse_lines(self.lines(source), schemas.TABLES[source])

    def scan_as_text(self, source: str) -> DataFrame:
        """Parse the source with every column as a string."""
        return delimited.parse_text_columns(
            self.lines(source), schemas.TABLES[source].names
        )

    def scan_inferred(self, source: str) -> DataFrame:
        """Parse the source with a schema inferred from an initial pass over all lines."""
        lines_df = self.lines(source)
        return delimited.parse_lines(
            lines_df, delimited.infer_schema(lines_df, schemas.TABLES[source].names)
        )


def restore_source_files(
    export: Export,
    sources: Sequence[str] = SOURCES,
    folder: str | None = None,
    catalog_encoding: str = delimited.UTF_8,
) -> Delivery:
    """Restore an export's archived files to a new `folder`, or by default as compressed files in scratch storage."""
    source_files = Delivery(
        export.spark,
        folder or new_scratch_folder(export.spark, "delivery"),
        catalog_encoding,
    )
    for source in sources:
        lines_df = export.read(LINE_TABLES[source])
        delimited.write_lines(
            lines_df,
            source_files.path(source),
            source_files.encoding(source),
            compressed=not folder,
        )
    return source_files
