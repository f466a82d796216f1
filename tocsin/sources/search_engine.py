"""An Elasticsearch sink that stores a copy of the documents for dashboards.

Requires the ``elasticsearch-spark`` connector on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructField

from tocsin.functions.geo import is_valid_coordinate
from tocsin.schemas import (
    DOCUMENT_SCHEMA,
    FIELDS_WITH_ALL_WORDS,
    FIELDS_WITH_STOP_WORDS,
    LABEL_FIELDS,
)

# Elasticsearch field mappings by Spark type, including the date formats the store declares.
_ENGINE_TYPES = {
    "string": {"type": "keyword"},
    "integer": {"type": "integer"},
    "long": {"type": "long"},
    "boolean": {"type": "boolean"},
    "struct": {"type": "geo_point"},
    "timestamp": {
        "type": "date",
        "format": "yyyy-MM-dd||yyyy-MM-dd HH:mm:ss||epoch_millis",
    },
}
_ANALYZER = "without_stop_words"
# Write in batches of 1,000 documents or 1 MB, without forcing an index refresh.
_BULK_WRITE_OPTIONS = {
    "es.batch.size.entries": "1000",
    "es.batch.size.bytes": "1mb",
    "es.batch.write.refresh": "false",
}


def _build_mapping(schema_field: StructField) -> dict:
    if schema_field.name not in (*FIELDS_WITH_STOP_WORDS, *FIELDS_WITH_ALL_WORDS):
        return _ENGINE_TYPES[schema_field.dataType.typeName()]
    mapping = {"type": "text"}
    if schema_field.name in FIELDS_WITH_STOP_WORDS:
        mapping["analyzer"] = _ANALYZER
    if schema_field.name in LABEL_FIELDS:
        mapping["fields"] = {"keyword": _ENGINE_TYPES["string"]}
    return mapping


def build_index_definition() -> dict:
    """Build the create-index request body with the store's field mappings and text analysis."""
    analyzer = {"type": "standard", "stopwords": "_english_"}
    return {
        "settings": {"analysis": {"analyzer": {_ANALYZER: analyzer}}},
        "mappings": {
            "properties": {f.name: _build_mapping(f) for f in DOCUMENT_SCHEMA}
        },
    }


@dataclass(frozen=True)
class SearchEngineIndex:
    """The index ``name`` hosted on ``nodes``. ``options`` are passed through to the connector."""

    nodes: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "org.elasticsearch.spark.sql"

    def put(self, documents: DataFrame) -> None:
        """Index documents with unique ids, replacing any existing documents with those ids."""
        # Elasticsearch rejects the whole document if its geo_point is incomplete or out of range.
        has_valid_location = is_valid_coordinate(
            col("location.lat"), col("location.lon")
        )
        df = documents.select(*DOCUMENT_SCHEMA.names)
        df = df.withColumn("location", when(has_valid_location, col("location")))
        target = {
            "es.nodes": self.nodes,
            "es.resource": self.name,
            "es.mapping.id": "eventid",
        }
        options = {**_BULK_WRITE_OPTIONS, **target, **self.options}
        df.write.format(self.connector).options(**options).mode("append").save()
