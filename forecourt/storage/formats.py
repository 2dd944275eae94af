"""Reader and writer options for the supported report file formats."""

# Spreadsheet-compatible CSV: a header row, quotes escaped by doubling, and quoted line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}

READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        # Use a sentinel that never occurs in the data so quoted empty strings are not read as null.
        "nullValue": "\0null\0",
    },
}
