"""Options for CSV with headers that round-trips any string or double and distinguishes null from empty."""

from tallywave.sources.partitioned import ROWS_PER_FILE

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

WRITE_OPTIONS = {**_DIALECT, "maxRecordsPerFile": ROWS_PER_FILE}

# Null is written as an empty field and the empty string as "". The reader only distinguishes them if
# nullValue is non-empty, so use Unicode noncharacters as a sentinel.
READ_OPTIONS = {**_DIALECT, "multiLine": True, "nullValue": "\ufffe\uffff"}
