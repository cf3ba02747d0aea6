"""The declared shapes of the platform's data.

Column names are Portuguese: *aglomeracao* is an urban agglomeration, *municipio* a municipality,
*uf* a state, *regiao* a region, *nome* a name and *sigla* an abbreviation. Times are stored
without a zone and mean UTC.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()


def build_struct(**fields: DataType) -> StructType:
    """A struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_type_at_path(schema: StructType, path: str) -> DataType:
    """The type at a dotted path, stepping into the elements of any array on the way."""
    found: DataType = schema
    for name in path.split("."):
        parent = found.elementType if isinstance(found, ArrayType) else found
        found = parent[name].dataType
    return found


# An agglomeration as the source API describes it.
REGION_SCHEMA = build_struct(id=INT, sigla=TEXT, nome=TEXT)
STATE_SCHEMA = build_struct(id=INT, sigla=TEXT, nome=TEXT, regiao=REGION_SCHEMA)
MEMBER_SCHEMA = build_struct(id=INT, nome=TEXT, UF=STATE_SCHEMA)
DOCUMENT_SCHEMA = build_struct(id=TEXT, nome=TEXT, municipios=ArrayType(MEMBER_SCHEMA))

# The columns of the serving table, and where each comes from in a document.
SERVING_COLUMN_PATHS = {
    "aglomeracao_id": "id",
    "aglomeracao_nome": "nome",
    "municipio_id": "municipios.id",
    "municipio_nome": "municipios.nome",
    "uf_id": "municipios.UF.id",
    "uf_sigla": "municipios.UF.sigla",
    "uf_nome": "municipios.UF.nome",
    "regiao_id": "municipios.UF.regiao.id",
    "regiao_sigla": "municipios.UF.regiao.sigla",
    "regiao_nome": "municipios.UF.regiao.nome",
}
SERVING_ROW_SCHEMA = build_struct(
    **{
        name: get_type_at_path(DOCUMENT_SCHEMA, path)
        for name, path in SERVING_COLUMN_PATHS.items()
    }
)

# The longest text, in code points, that a length-limited store takes in each column.
LENGTH_LIMITS = {
    "aglomeracao_id": 10,
    "aglomeracao_nome": 200,
    "municipio_nome": 200,
    "uf_sigla": 2,
    "uf_nome": 100,
    "regiao_sigla": 5,
    "regiao_nome": 100,
}

# The JSON payload of a message on the readings topic, and the fields it cannot do without.
READING_PAYLOAD_SCHEMA = build_struct(
    reading_id=LONG,
    observed_at=TIMESTAMP,
    municipio_id=LONG,
    indicator_id=LONG,
    station_id=LONG,
    amount=INT,
)
READING_REQUIRED_FIELDS = ("reading_id", "observed_at")

# The payload that is published again for other consumers, with the municipality's state.
ENRICHED_PAYLOAD_SCHEMA = StructType(
    [*READING_PAYLOAD_SCHEMA, StructField("uf_sigla", TEXT)]
)

# One JSON line of a job log.
LOG_ENTRY_SCHEMA = build_struct(
    timestamp=TIMESTAMP, level=TEXT, event=TEXT, logger=TEXT, filename=TEXT, lineno=INT
)

# The stored tables of a data folder.
TABLE_SCHEMAS = {
    "api_responses": build_struct(
        response_id=LONG,
        request_url=TEXT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=TEXT,
    ),
    "aglomeracao_docs": build_struct(
        record_id=LONG,
        extracted_at=TIMESTAMP,
        id=TEXT,
        nome=TEXT,
        municipios=ArrayType(MEMBER_SCHEMA),
    ),
    "served_rows": SERVING_ROW_SCHEMA,
    "drop_lines": build_struct(
        line_id=LONG, file_name=TEXT, line_no=INT, line_text=TEXT
    ),
    "municipios": build_struct(
        municipio_id=LONG, nome=TEXT, uf_id=LONG, populacao=INT, zona=TEXT, relevo=TEXT
    ),
    "ufs": build_struct(uf_id=LONG, sigla=TEXT, nome=TEXT, regiao_id=LONG),
    "regioes": build_struct(regiao_id=LONG, sigla=TEXT, nome=TEXT),
    "indicators": build_struct(indicator_id=LONG, code=TEXT, theme=TEXT, unit=TEXT),
    "readings": build_struct(
        reading_id=LONG,
        observed_at=TIMESTAMP,
        received_at=TIMESTAMP,
        municipio_id=LONG,
        indicator_id=LONG,
        station_id=LONG,
        amount=INT,
        attrs=TEXT,
    ),
    "topic_messages": build_struct(
        msg_offset=LONG,
        msg_partition=INT,
        msg_time=TIMESTAMP,
        schema_id=LONG,
        msg_key=BinaryType(),
        msg_value=BinaryType(),
    ),
    "schema_versions": build_struct(
        schema_id=LONG,
        subject=TEXT,
        version_no=INT,
        field_specs=ArrayType(
            build_struct(name=TEXT, data_type=TEXT, required=BooleanType())
        ),
    ),
    "log_lines": build_struct(line_id=LONG, log_path=TEXT, line_text=TEXT),
    "documents": build_struct(doc_id=LONG, text=TEXT),
}

# The type names of field specs and registered schemas.
FIELD_TYPES = {"STRING": TEXT, "INT": INT, "LONG": LONG, "TIMESTAMP": TIMESTAMP}
TYPE_NAMES = {data_type: name for name, data_type in FIELD_TYPES.items()}
