"""The trade record schema, input table schemas and constants shared by all jobs."""

FIELD_TYPES = {
    "country": "string",
    "year": "int",
    "commodity_code": "string",
    "commodity": "string",
    "flow": "string",
    "price": "double",
    "weight": "double",
    "unit": "string",
    "amount": "double",
    "category": "string",
}
FIELDS = tuple(FIELD_TYPES)
TEXT_FIELDS = tuple(name for name in FIELDS if FIELD_TYPES[name] == "string")
NUMBER_FIELDS = tuple(name for name in FIELDS if FIELD_TYPES[name] == "double")
FIELD_COUNT = len(FIELDS)

# Text format: delimiter, first word of a header, fill values and valid year range.
SEPARATOR = ";"
HEADER_WORD = "country"
TEXT_FILL = "Unknown"
NUMBER_FILL = -1
MIN_VALID_YEAR = 1900
MAX_VALID_YEAR = 2100

# Commodity code of the subtotal row for a country, year and flow.
SUBTOTAL_CODE = "TOTAL"

# Default filter values for the standard reports. Job arguments can override them.
DEFAULT_COUNTRY_SPELLINGS = ("brazil", "brasil")
REPORT_YEAR = 2016
EXPORT = "export"
IMPORT = "import"

# Labels that report consumers expect: country count, lowest-priced and highest-priced record.
DEFAULT_COUNTRY_LABEL = "Brazil_transactions"
MIN_LABEL = "Transacao_mais_barata_BR_2016"
MAX_LABEL = "Transacao_mais_cara_BR_2016"

RECORD_COLUMNS = ", ".join(
    f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
)

# Schemas of the tables in a data folder, each stored as NAME.parquet. Timestamps are in UTC.
TABLE_SCHEMAS = {
    "trade_lines": "line_id bigint, file_name string, sent_at timestamp_ntz, line string",
    "archive_lines": "line_id bigint, file_name string, line string",
    "fire_lines": "line_id bigint, line string",
    "trade_records": f"record_id bigint, {RECORD_COLUMNS}, loaded_at timestamp_ntz",
    "trade_revisions": (
        "revision_id bigint, record_id bigint, revised_at timestamp_ntz, withdrawn boolean, "
        f"{RECORD_COLUMNS}"
    ),
    "country_aliases": "spelling string, country string",
}
