"""What each source's export looks like, and how its columns map to the common schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class Field:
    """A required column: its header in the file, its name in tables, its name once aligned."""

    header: str
    column: str
    renamed: str | None = None

    @property
    def aligned(self) -> str:
        """The name that both sources share for this field."""
        return self.renamed or self.column

    @property
    def is_year(self) -> bool:
        """Whether this is the publication year, the one field that is not text."""
        return self.aligned == "publication_year"

    @property
    def data_type(self) -> DataType:
        """The column's type in tables."""
        return IntegerType() if self.is_year else StringType()


@dataclass(frozen=True)
class ExportLayout:
    """A source's name, the place of the headers in its files, and the columns a merge needs.

    Each of ``sheets`` is tried with each of ``header_rows``, counted from 1, until all required
    headers are found.
    """

    name: str
    sheets: tuple[str, ...]
    header_rows: tuple[int, ...]
    fields: tuple[Field, ...]

    def placed(
        self,
        sheets: Sequence[str] | None = None,
        header_rows: Sequence[int] | None = None,
    ) -> ExportLayout:
        """The same layout for files that have their headers elsewhere."""
        if isinstance(sheets, str) or any(row < 1 for row in header_rows or ()):
            raise ValueError(
                "Give a list of sheet names, and header rows counted from 1"
            )
        sheets, header_rows = sheets or self.sheets, header_rows or self.header_rows
        return replace(self, sheets=tuple(sheets), header_rows=tuple(header_rows))

    @property
    def headers(self) -> list[str]:
        """The required headers, as the export spells them."""
        return [field.header for field in self.fields]

    @property
    def columns(self) -> list[str]:
        """The required columns, as the source's own table names them."""
        return [field.column for field in self.fields]

    @property
    def aligned_columns(self) -> list[str]:
        """The required columns under their common names."""
        return [field.aligned for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The declared schema of the required columns."""
        return StructType(
            [StructField(field.column, field.data_type) for field in self.fields]
        )


# The required headers of the preferred source's export.
WOS = ExportLayout(
    name="WoS",
    sheets=("savedrecs",),
    header_rows=(1,),
    fields=(
        Field("Authors", "authors"),
        Field("Author Full Names", "author_full_names"),
        Field("Article Title", "article_title"),
        Field("Source Title", "source_title"),
        Field("Document Type", "document_type"),
        Field("Addresses", "addresses"),
        Field("Reprint Addresses", "reprint_addresses"),
        Field("Email Addresses", "email_addresses"),
        Field("Publisher", "publisher"),
        Field("ISSN", "issn"),
        Field("eISSN", "eissn"),
        Field("Journal Abbreviation", "journal_abbreviation"),
        Field("Journal ISO Abbreviation", "journal_iso_abbreviation"),
        Field("Publication Year", "publication_year"),
        Field("DOI", "doi"),
        Field("UT (Unique WOS ID)", "wos_id"),
        Field("Open Access Designations", "open_access"),
    ),
)

# The required headers of the second source's export, which stand below a banner row.
DIMENSIONS = ExportLayout(
    name="Dimensions",
    sheets=("Sheet1",),
    header_rows=(2,),
    fields=(
        Field("DOI", "doi"),
        Field("Title", "title", "article_title"),
        Field("Source title", "source_title"),
        Field("Publisher", "publisher"),
        Field("PubYear", "pub_year", "publication_year"),
        Field("Open Access", "open_access"),
        Field("Publication Type", "publication_type", "document_type"),
        Field("Authors", "authors", "author_full_names"),
        Field("Corresponding Authors", "corresponding_authors", "reprint_addresses"),
        Field("Authors Affiliations", "authors_affiliations", "addresses"),
        Field("Dimensions URL", "dimensions_url"),
    ),
)

# A record of either source in the common schema, and a row of the publication list.
ALIGNED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        *WOS.schema,
        StructField("database", StringType()),
        StructField("institution_ca", BooleanType()),
        StructField("dimensions_url", StringType()),
        StructField("title_cleaned", StringType()),
    ]
)
COMBINED_SCHEMA = StructType(
    [*ALIGNED_SCHEMA, StructField("suspicious", IntegerType())]
)
