"""Incident record schemas: raw export row, message, log entry and stored document."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


DATE_FIELDS = ("iyear", "imonth", "iday")
COUNT_FIELDS = ("nkill", "nwound")
INT_FIELDS = (*DATE_FIELDS, *COUNT_FIELDS)
FLAG_FIELDS = ("success", "suicide", "extended")
LABEL_FIELDS = (
    "country_txt",
    "region_txt",
    "provstate",
    "city",
    "attacktype1_txt",
    "targtype1_txt",
    "gname",
    "weaptype1_txt",
)

# Columns read from a CSV export, all as strings.
RAW_FIELDS = (
    "eventid",
    *DATE_FIELDS,
    *LABEL_FIELDS,
    *COUNT_FIELDS,
    "latitude",
    "longitude",
    "summary",
    *FLAG_FIELDS,
)

# Incident attributes in a message, excluding the ID.
MESSAGE_DATA_FIELDS = (
    *DATE_FIELDS,
    "country_txt",
    "region_txt",
    "attacktype1_txt",
    *COUNT_FIELDS,
)
INGEST_FIELDS = ("eventid", *MESSAGE_DATA_FIELDS)

# JSON message fields, in serialization order.
MESSAGE_SCHEMA = struct_of(
    eventid=StringType(),
    iyear=IntegerType(),
    imonth=IntegerType(),
    iday=IntegerType(),
    country_txt=StringType(),
    region_txt=StringType(),
    attacktype1_txt=StringType(),
    nkill=IntegerType(),
    nwound=IntegerType(),
    timestamp=StringType(),
)
MESSAGE_FIELDS = tuple(MESSAGE_SCHEMA.names)

# Schema of a topic log entry. A higher msg_seq means a later write.
LOG_SCHEMA = struct_of(
    msg_seq=LongType(),
    topic_partition=IntegerType(),
    topic_offset=LongType(),
    broker_ts=TimestampType(),
    key=BinaryType(),
    value=BinaryType(),
)
# Wide enough for a composite sequence number, such as timestamp, partition and offset.
WIDE_SEQ_TYPE = DecimalType(38, 0)
LOG_POSITION_FIELDS = ("msg_seq", "topic_partition", "topic_offset")

# Schema of a stored document.
DOCUMENT_SCHEMA = struct_of(
    eventid=StringType(),
    iyear=IntegerType(),
    imonth=IntegerType(),
    iday=IntegerType(),
    country_txt=StringType(),
    region_txt=StringType(),
    provstate=StringType(),
    city=StringType(),
    attacktype1_txt=StringType(),
    targtype1_txt=StringType(),
    gname=StringType(),
    weaptype1_txt=StringType(),
    nkill=IntegerType(),
    nwound=IntegerType(),
    casualties=LongType(),
    timestamp=TimestampType(),
    location=struct_of(lat=DoubleType(), lon=DoubleType()),
    summary=StringType(),
    success=BooleanType(),
    suicide=BooleanType(),
    extended=BooleanType(),
    severity_level=StringType(),
    processed_timestamp=TimestampType(),
)

# Fields derived during enrichment.
DERIVED_FIELDS = ("casualties", "severity_level", "processed_timestamp")

# Analysed text fields: the first group has stop words removed; the second keeps every token.
FIELDS_WITH_STOP_WORDS = ("country_txt", "region_txt", "attacktype1_txt", "summary")
FIELDS_WITH_ALL_WORDS = ("provstate", "city", "targtype1_txt", "gname", "weaptype1_txt")
