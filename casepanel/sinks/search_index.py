"""Search-index output: documents in bulk form (one JSON object per line) and the merged
index contents as a columnar table.

The bulk files are what an indexing client loads; the merged table is the index as it stands
after the load, written to a new location so that the contents being read are never overwritten.
Where Spark has a connector for the search engine, documents can go to it directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.operators.documents import DOCUMENT_FIELDS

# Types of the document fields.
DOCUMENT_SCHEMA = (
    "id int, recordDate date, state string, country string, totalConfirmed int, "
    "newConfirmed int, totalDeaths int, newDeaths int, totalRecovered int, newRecovered int"
)


def bulk_lines(documents: DataFrame) -> DataFrame:
    """Each document as one JSON text line; dates as ``yyyy-MM-dd``, Unicode kept."""
    return documents.select(
        F.to_json(F.struct(*DOCUMENT_FIELDS), {"dateFormat": "yyyy-MM-dd"}).alias("value")
    )


def write_bulk_documents(documents: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite ``path`` with the documents as JSON lines, written in parallel.

    With ``compression`` (such as ``gzip``) the files take a fraction of the space.
    """
    bulk_lines(documents).write.mode("overwrite").text(path, compression=compression)


def read_bulk_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents written by :func:`write_bulk_documents`, typed."""
    return spark.read.schema(DOCUMENT_SCHEMA).option("dateFormat", "yyyy-MM-dd").json(path)


def write_index(index: DataFrame, path: str) -> None:
    """Write merged index contents to ``path`` (a new location, never the one read)."""
    index.write.mode("errorifexists").parquet(path)


def send_documents(documents: DataFrame, fmt: str, target: str, options: dict[str, str] | None = None) -> None:
    """Hand the documents to the connector named ``fmt``, to be added to ``target``.

    ``options`` are the connector's own, such as the field that identifies a document; by that it
    replaces the documents that it already has.
    """
    documents.select(*DOCUMENT_FIELDS).write.format(fmt).mode("append").options(**(options or {})).save(target)
